"""Market time-series analytics on Spark: features, direction forecasts and backtests."""

__version__ = "0.2.0"
