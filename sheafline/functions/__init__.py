"""Stateless column expressions that run in the JVM and work in batch and streaming queries."""
