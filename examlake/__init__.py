"""Load hospital patient and lab exam deliveries into a Parquet data lake and report on them."""

__version__ = "0.1.0"
