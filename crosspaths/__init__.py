"""Contact tracing and co-location analysis over cell-station presence logs, on Spark."""

__version__ = "0.1.0"
