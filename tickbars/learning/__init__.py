"""Models trained on tick data, either per symbol within Spark tasks or market-wide with Spark ML."""
