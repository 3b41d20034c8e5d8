"""Spark jobs for analyzing users' online time and the message topics that carry the activity data."""

__version__ = "0.1.0"
