"""Electricity demand ingestion, feature engineering, forecasting and reporting on Apache Spark."""

__version__ = "0.1.0"
