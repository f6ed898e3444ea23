"""Operators to detect, count, nullify and drop missing values.

A value is missing if it is null, a blank string, NaN or infinite.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import DataType, FractionalType, StringType

from sheafline.functions.numbers import is_finite
from sheafline.functions.text import has_text, strip


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true if none of ``columns`` is missing, else false or null."""
    schema = df.schema
    return reduce(
        operator.and_, (_is_present(name, schema[name].dataType) for name in columns)
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``, and trim strings in those columns.

    The filter runs on the raw values so that it is pushed down to the scan. Trimming is pruned
    from plans that never read the string columns.
    """
    return strip_text(df.filter(is_complete(df, columns)), columns)


def dropped_row_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return aggregates counting all rows and the rows that ``drop_incomplete`` would drop."""
    total_count = count("*")
    complete_count = count_if(is_complete(df, columns))
    return [
        total_count.alias("rows_read"),
        (total_count - complete_count).alias("rows_dropped"),
    ]


def strip_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace from the string columns in ``columns``."""
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: strip(name) for name in string_cols})


def missing_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values with null and trim strings in ``columns``."""
    schema = df.schema
    nullified_cols = {
        name: when(_is_present(name, schema[name].dataType), col(name))
        for name in columns
    }
    return strip_text(df.withColumns(nullified_cols), columns)


def missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the number of missing values across ``columns`` for each row."""
    schema = df.schema
    flags = (
        when(_is_present(name, schema[name].dataType), 0).otherwise(1)
        for name in columns
    )
    return reduce(operator.add, flags)


def _is_present(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return has_text(col(name))
    if isinstance(data_type, FractionalType):
        return is_finite(col(name))
    return col(name).isNotNull()
