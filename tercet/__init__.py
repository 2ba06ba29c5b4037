"""Spark jobs for smart-meter alerts, web-page classification and drug-safety report tagging."""

__version__ = "0.1.0"
