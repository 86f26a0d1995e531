"""Quejario: Spark ETL from consumer complaint extracts to a star-schema warehouse and reports."""

__version__ = "0.1.0"
