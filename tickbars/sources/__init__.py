"""Tick data sources: the provider API, its responses, landing files and stored input tables."""
