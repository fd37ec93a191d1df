"""Load, clean, curate, analyse and classify railway service-status records with Apache Spark."""

__version__ = "0.1.0"
