"""Spark pipelines that ingest market tick data, model it into daily prices, and validate and analyse it."""
