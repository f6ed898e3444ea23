"""Jobs that train, compare and evaluate yield models."""
