"""Spark jobs that curate labelled image datasets and enrich image, text and audio tables."""

__version__ = "0.1.0"
