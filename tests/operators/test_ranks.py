"""Test exact quantiles, row numbering, train/test splits and sampling."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.ordering import (
    top_per_group,
    with_row_number,
    with_running_total,
)
from sheafline.operators.quantiles import (
    exact_quantiles,
    grouped_quantiles,
    order_statistics,
)
from sheafline.operators.sampling import exact_sample, held_out_rows, with_split
from tests.support import to_sorted_pandas

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.975, 1.0]


def sort_by_hash(keys) -> list[int]:
    return sorted(keys, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest())


def test_quantiles_match_numpy_across_distributions(spark):
    rng, size = np.random.default_rng(5), 3_001
    columns = {
        "signed": rng.standard_cauchy(size),
        "hot": np.where(rng.random(size) < 0.4, 7.0, rng.normal(7, 1, size)),
        "crowded": 1e9
        + rng.integers(0, 500, size) * 1e-6
        + (rng.random(size) < 0.01) * 1e5,
        "vast": rng.choice([-1, 0, -0.0, 1], size)
        * 10.0 ** rng.integers(-320, 307, size),
        "constant": np.full(size, 0.1),
    }
    result = exact_quantiles(
        spark.createDataFrame(pd.DataFrame(columns)), list(columns), PROBABILITIES
    )
    for name, values in columns.items():
        np.testing.assert_allclose(
            result[name], np.quantile(values, PROBABILITIES), rtol=1e-15
        )


def test_quantiles_interpolate_and_skip_nulls(spark):
    df = create_local_dataframe(
        spark, [(value, None) for value in (9, None, 1, 4, 2)], "x int, empty double"
    )
    result = exact_quantiles(df, ["x", "empty"], [0.25, 0.5, 0.75])
    assert result == {"x": [1.75, 3.0, 5.25], "empty": [None] * 3}


def test_order_statistics_keep_large_integers_exact(spark):
    result = order_statistics(
        spark.range(2**62, 2**62 + 1_000), ["id"], lambda *_: [1, 501]
    )["id"]
    assert (result.count, result.at_rank) == (1_000, {1: 2**62 + 1, 501: 2**62 + 501})


@pytest.mark.parametrize("groups", [3, 200])
def test_grouped_quantiles_with_skewed_groups(spark, tiny_tasks, groups):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {"group": rng.zipf(1.6, 600) % groups, "x": rng.integers(0, 150, 600) / 4}
    )
    result = grouped_quantiles(
        spark.createDataFrame(pdf), "group", "x", {"low": 0.25, "mid": 0.5}
    )
    expected = pdf.groupby("group")["x"].quantile([0.25, 0.5]).unstack()
    np.testing.assert_allclose(
        to_sorted_pandas(result, "group")[["low", "mid"]], expected
    )


def test_running_totals_and_row_numbers_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "id % 7 AS weight")
    totals = to_sorted_pandas(
        with_running_total(df, ["weight", "id"], "weight", "before"), "weight", "id"
    )
    assert (
        totals["before"].tolist()
        == (totals["weight"].cumsum() - totals["weight"]).tolist()
    )
    numbered = to_sorted_pandas(
        with_row_number(df, ["weight", "id"], "place", start=1), "weight", "id"
    )
    assert numbered["place"].tolist() == list(range(1, 501))


def test_top_per_group_limits_groups_before_the_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS side"), ["side"], ["id"], 2
    )
    assert sorted(top_df.collect()) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("count", "share"), [(0, "1/5"), (1, "1/5"), (30, "1/10"), (50_003, "3/10")]
)
def test_split_holds_out_exactly_the_lowest_hashes(spark, count, share):
    holdout_df = held_out_rows(with_split(spark.range(count), "id", Fraction(share)))
    expected = sort_by_hash(range(count))[: math.ceil(count * Fraction(share))]
    assert {row.id for row in holdout_df.collect()} == set(expected)


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique key"):
        with_split(spark.range(10).selectExpr("1 AS id"), "id")


def test_sample_uses_hash_order_regardless_of_partitioning(spark):
    sample_df = exact_sample(spark.range(400).repartition(5), "id", 25)
    assert (
        to_sorted_pandas(sample_df, "place")["id"].tolist()
        == sort_by_hash(range(400))[:25]
    )
