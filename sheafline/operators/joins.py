"""Join a large fact table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from sheafline.operators import bounded
from sheafline.sources.storage import materialize_with_metric

SALT = "_salt"

# Caps the broadcast of hot key hashes at 16 MB. This covers every hot key for up to 250 billion
# rows; beyond that, any unsalted key accounts for less than a millionth of the rows.
_MAX_HOT_KEYS = 1_000_000

# Approximate number of rows sampled per task's worth of data to estimate key frequencies.
_SAMPLES_PER_TASK = 250


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is broadcast only if it is known to be small. Otherwise it uses a
    sort-merge join, with hot keys salted to reduce skew."""

    table: DataFrame
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame) -> "Lookup":
        """Materialize the table and estimate its size to decide whether to broadcast it."""
        row_bytes = " + ".join(
            _size_estimate_sql(f"`{field.name}`", field.dataType)
            for field in table.schema
        )
        table, size = materialize_with_metric(
            table, expr(f"coalesce(sum({row_bytes}), 0)")
        )
        return cls(table, size <= bounded.BROADCAST_BYTES)

    def select(self, *expressions: str) -> "Lookup":
        """Return a lookup with its columns renamed or pruned."""
        return Lookup(self.table.selectExpr(*expressions), self.is_small)

    def join(
        self, facts: DataFrame, keys: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Add the lookup columns to ``facts`` using an inner or left join.

        ``spread_by`` is the column hashed for salting; it should vary within each join key.
        """
        if self.is_small:
            return facts.join(broadcast(self.table), list(keys), how)
        facts, table = salt_hot_keys(facts, self.table, keys, spread_by)
        return facts.join(table.hint("merge"), [*keys, SALT], how).drop(SALT)


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_salt: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides of a join to split up hot keys.

    Fact rows of a hot key are distributed across salts by a hash of ``spread_by``, and its lookup
    rows are replicated once per salt. All other rows get salt 0 and are not replicated. Detecting
    hot keys requires an extra scan of ``facts``. ``rows_per_salt`` is the approximate limit on fact
    rows per key and salt, and defaults to the task row limit.
    """
    key_hash = xxhash64(*keys)
    rows_per_salt = rows_per_salt or bounded.TASK_ROWS
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_salt)
    threshold = fraction * rows_per_salt
    frequencies = (
        facts.sample(fraction, seed=0).groupBy(key_hash.alias("_hash")).count()
    )
    hot_keys = frequencies.filter(col("count") > threshold).orderBy(desc("count"))
    hot_keys = (
        hot_keys.limit(_MAX_HOT_KEYS)
        .select("_hash", ceil(col("count") / threshold))
        .toArrow()
    )
    if not len(hot_keys):
        return facts.withColumn(SALT, lit(0)), lookup.withColumn(SALT, lit(0))
    hot_keys_df = broadcast(
        facts.sparkSession.createDataFrame(hot_keys).toDF("_hash", "_salts")
    )
    salt_count = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys_df, key_hash == col("_hash"), "left")
        return joined.select(*df.columns, salt.alias(SALT))

    return (
        add_salt(facts, pmod(xxhash64(spread_by), salt_count)),
        add_salt(lookup, explode(sequence(lit(0), salt_count - 1))),
    )


def _size_estimate_sql(column: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType):
        is_string_array = isinstance(data_type.elementType, StringType)
        content_bytes = (
            f"octet_length(concat_ws('', {column}))" if is_string_array else "0"
        )
        return f"16 + 16 * coalesce(array_size({column}), 0) + {content_bytes}"
    return "16"
