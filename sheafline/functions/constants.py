"""Small lookup tables as constant expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
