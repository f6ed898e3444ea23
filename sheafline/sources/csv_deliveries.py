"""Read CSV files whose headers differ from file to file.

Spark's CSV source applies one column order to all files. Delivered files differ in column order,
padding and extra columns, so each line is parsed against the header of its own file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from sheafline.functions.text import strip
from sheafline.operators.joins import Lookup
from sheafline.sources.storage import materialize

# Matches a comma and a field: quoted (inner quotes doubled), or unquoted up to the next comma.
_FIELD_PATTERN = r',((?:"[^"]*+"?)++[^,]*+|[^,]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as rows of ``file_id``, ``line_no`` and ``line_text``.

    Large files are read in multiple splits. ``line_no`` 1 is always a file's first line; the other
    values are unique IDs rather than actual line numbers.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines)
    header_ids = (
        lines.filter("piece = 0")
        .groupBy("file_id")
        .agg(F.min("arrival").alias("first"))
    )
    lines = Lookup.measured(header_ids).join(lines, ["file_id"], spread_by="arrival")
    line_no = when(col("arrival") == col("first"), 1).otherwise(col("arrival") + 2)
    return lines.select("file_id", line_no.alias("line_no"), "line_text")


def parse_fields_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into the requested string columns, using its file's header.

    A field is null if its file has no header or lacks the column, or if its line has more or fewer
    fields than the header.
    """
    layouts = Lookup.measured(
        _parse_header_layouts(lines.filter("line_no = 1"), columns)
    )
    records = layouts.join(
        lines.filter("line_no > 1"), ["file_id"], spread_by="line_no", how="left"
    )
    fields = when(array_size("fields") == col("width"), col("fields"))
    projection = [
        get(fields, col("positions")[i]).alias(name) for i, name in enumerate(columns)
    ]
    return (
        records.withColumn("fields", _split(col("line_text")))
        .select(projection)
        .select([_unquote(col(name)).alias(name) for name in columns])
    )


def _parse_header_layouts(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's field count and the index of each requested column (-1 if missing)."""
    fields = _split(ltrim("line_text", lit(_BYTE_ORDER_MARK)))
    parsed_df = headers.withColumn(
        "titles", transform(fields, lambda field: strip(_unquote(field)))
    )
    positions = array(
        *(array_position("titles", name).cast("int") - 1 for name in columns)
    )
    return parsed_df.select(
        "file_id", size("titles").alias("width"), positions.alias("positions")
    )


def _split(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, r'(?s)\A"(.*)"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
