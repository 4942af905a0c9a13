"""Smart-meter ingestion, cleaning, reporting, streaming and load forecasting on Spark."""

__version__ = "0.1.0"
