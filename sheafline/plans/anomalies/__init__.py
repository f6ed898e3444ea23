"""Anomaly detection and root cause analysis jobs."""
