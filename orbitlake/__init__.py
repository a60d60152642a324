"""A satellite-telemetry lakehouse on PySpark: ingest, tables, packet codecs and fleet audits."""

__version__ = "0.1.0"
