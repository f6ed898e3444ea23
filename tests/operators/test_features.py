"""Tests for feature cleaning, scaling and encoding."""

import math

import numpy as np
import pandas as pd
import pytest

from sheafline.functions.text import parse_decimal
from sheafline.operators import encoding
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.cleaning import drop_incomplete, missing_count, missing_to_null
from sheafline.operators.encoding import fit_categories, fit_standardised_space
from sheafline.operators.level_tables import LevelTable
from sheafline.operators.scaling import (
    Scaler,
    column_moments,
    fit_imputed_robust,
    fit_imputed_standard,
)
from tests import brute_force


def collect_matrix(df, column) -> np.ndarray:
    return np.array([row[0] for row in df.select(column).collect()])


def test_treats_null_blank_and_non_finite_values_as_missing(spark):
    rows = [
        ("\u2003 a \t b\xa0\n", 0.0),
        (" \t\u3000", 1.0),
        (None, math.nan),
        ("b", -math.inf),
    ]
    df = create_local_dataframe(spark, rows, "name string, x double")
    columns = ["name", "x"]
    assert drop_incomplete(df, columns).collect() == [("a \t b", 0.0)]
    assert missing_to_null(df, columns).collect() == [
        ("a \t b", 0.0),
        (None, 1.0),
        (None, None),
        ("b", None),
    ]
    assert collect_matrix(df, missing_count(df, columns)).tolist() == [0, 1, 2, 1]


def test_parse_decimal_accepts_only_decimal_literals(spark):
    valid_cases = {"12": 12.0, "\xa0-1.25e+03 ": -1250.0, ".5": 0.5, "+7.": 7.0}
    invalid_cases = dict.fromkeys(
        ["", "1,250.00", "nan", "inf", "1d", "0x1p3", "2019/II", "1 2", "."]
    )
    df = create_local_dataframe(spark, zip(valid_cases | invalid_cases), "text string")
    assert (
        dict(df.select("text", parse_decimal(df.text)).collect())
        == valid_cases | invalid_cases
    )


def test_constant_and_all_null_columns_scale_to_zero(spark):
    df = spark.range(0, 1_000, 1, 7).selectExpr(
        "0.1D AS constant", "double(NULL) AS empty"
    )
    assert not collect_matrix(df, fit_imputed_standard(df, df.columns).point()).any()
    assert not collect_matrix(
        df, fit_imputed_robust(df, df.columns, 1_000).point()
    ).any()
    assert not collect_matrix(
        df, Scaler.min_max(column_moments(df, ["constant"])).point()
    ).any()


def test_scaling_uses_imputed_column_for_any_number_of_missing_values(spark):
    values = np.random.default_rng(7).lognormal(size=14)
    pdf = pd.DataFrame(
        {f"gaps_{n}": np.where(np.arange(14) < n, np.nan, values) for n in range(13)}
    )
    df = missing_to_null(spark.createDataFrame(pdf), list(pdf))
    imputed = pdf.fillna(pdf.median())
    expected_robust = (imputed - imputed.median()) / (
        imputed.quantile(0.75) - imputed.quantile(0.25)
    ).replace(0, 1)
    np.testing.assert_allclose(
        collect_matrix(df, fit_imputed_robust(df, list(pdf), 14).point()),
        expected_robust,
        atol=1e-12,
    )
    standardised = collect_matrix(df, fit_imputed_standard(df, list(pdf)).point())
    np.testing.assert_allclose(
        standardised, brute_force.impute_and_standardise(pdf), atol=1e-12
    )


def test_unseen_and_null_categories_encode_as_all_zeros(spark):
    train_df = create_local_dataframe(
        spark, [("b", "x"), ("Z", "x"), ("é", "y")], "first string, second string"
    )
    categories = fit_categories(train_df, train_df.columns)
    assert [category.levels for category in categories] == [("Z", "b", "é"), ("x", "y")]
    test_df = create_local_dataframe(
        spark, [("b", "y"), ("B", "x"), ("é", None)], "first string, second string"
    )
    encoded_df = LevelTable.fit(train_df, train_df.columns).encode(test_df, "first")
    assert [row.hot_positions for row in encoded_df.collect()] == [[1, 4], [3], [2]]
    codes_df = test_df.select(*(category.code() for category in categories))
    assert codes_df.collect() == [(2, 2), (0, 1), (3, 0)]


def test_dense_and_compact_feature_representations_are_equivalent(spark):
    df = spark.range(40).selectExpr(
        "sqrt(id) AS x", "string(id * id % 7) AS a", "'only' AS b"
    )
    space = fit_standardised_space(df.where("a != '2'"), ["x"], ["a", "b"])
    dense = collect_matrix(df, space.dense())
    np.testing.assert_allclose(space.expand(collect_matrix(df, space.point())), dense)
    point_col, metric = space.distances()
    compact = collect_matrix(df, point_col)
    np.testing.assert_allclose(
        metric.to_each(compact, compact), brute_force.distances(dense, dense) ** 2
    )


def test_too_many_categories_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 9)
    with pytest.raises(ValueError, match="more than 9 levels"):
        fit_categories(spark.range(10).selectExpr("string(id) AS name"), ["name"])
