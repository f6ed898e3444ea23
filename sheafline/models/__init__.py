"""Models fitted in passes over a DataFrame and applied as column expressions."""
