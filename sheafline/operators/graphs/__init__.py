"""Operators on graphs represented as edge tables."""
