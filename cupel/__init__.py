"""Cupel refines JSON business events through bronze, silver and gold layers on Spark."""

__version__ = "0.1.0"
