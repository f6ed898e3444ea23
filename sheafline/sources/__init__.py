"""Reading inputs and writing outputs, models and intermediate results."""
