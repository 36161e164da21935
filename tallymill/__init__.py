"""A metrics store on Apache Spark: ingest, correct, aggregate, monitor and publish."""

__version__ = "0.2.0"
