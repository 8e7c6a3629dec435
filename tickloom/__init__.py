"""Price forecasting, drift monitoring, market risk and question answering on Spark."""

__version__ = "0.1.0"
