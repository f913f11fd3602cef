"""Daybook uses Spark to turn daily sales files into auditable revenue figures."""

__version__ = "0.1.0"
