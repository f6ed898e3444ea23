"""One-hot encoding using a lookup table of category levels, for columns of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, posexplode

from sheafline.operators.joins import Lookup
from sheafline.operators.ordering import with_row_number


@dataclass(frozen=True)
class LevelTable:
    """A mapping from ``(axis, level)`` to a ``position`` in a one-hot vector of length ``width``."""

    columns: tuple[str, ...]
    levels: Lookup
    width: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "LevelTable":
        """Index the distinct levels from 0, ordered by column and then by code point."""
        values = df.select(posexplode(array(*columns)).alias("axis", "level")).dropna()
        levels = Lookup.measured(
            with_row_number(values.distinct(), ["axis", "level"], "position")
        )
        return cls(tuple(columns), levels, levels.table.count())

    def encode(self, df: DataFrame, key: str) -> DataFrame:
        """Add a sorted ``hot_positions`` array, omitting unseen and null levels."""
        position_cols = [f"_{column}_position" for column in self.columns]
        encoded = df
        for axis, (column, position_col) in enumerate(zip(self.columns, position_cols)):
            levels = self.levels.table.filter(col("axis") == axis)
            levels = levels.selectExpr("level", "int(position)").toDF(
                column, position_col
            )
            encoded = Lookup(levels, self.levels.is_small).join(
                encoded, [column], key, "left"
            )
        hot_positions = array_compact(array(*position_cols))
        return encoded.select(*df.columns, hot_positions.alias("hot_positions"))
