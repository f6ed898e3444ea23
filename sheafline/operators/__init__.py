"""Generic DataFrame operators that take column names and contain no harvest-specific logic."""
