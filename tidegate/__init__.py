"""Tidegate uses Spark to compute flows through straits and canals from ship position reports (AIS)."""

__version__ = "0.1.0"
