"""Compliance filing from HR and payroll reports, built on Apache Spark."""

__version__ = "0.1.0"
