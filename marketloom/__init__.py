"""Equity market analytics on Spark: price loads, trend screens, analyst backtests and forecasts."""

__version__ = "0.1.0"
