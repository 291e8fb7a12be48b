"""Bronze, silver and gold tables for hospital admissions, built with PySpark."""

__version__ = "0.1.0"
