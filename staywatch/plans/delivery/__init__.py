"""Reporting on producer send receipts and reconciling them against the topic log."""
