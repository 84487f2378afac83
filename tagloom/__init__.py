"""Prepare, profile and classify short messages that carry many labels, on Spark."""

__version__ = "0.1.0"
