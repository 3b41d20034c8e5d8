"""Batch jobs that recompute alerts from the topic archive, tune the alert rule and read published alerts."""
