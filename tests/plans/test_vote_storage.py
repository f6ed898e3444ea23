"""Test that anomaly detector voting materializes the records' value columns only when needed."""

import pytest

from sheafline.columns import VALUE_COLUMNS
from sheafline.plans.anomalies import audit, consensus, detectors


@pytest.fixture
def stored_columns(monkeypatch) -> list[set[str]]:
    """Capture the columns of each DataFrame that the detectors materialize."""
    column_sets = []
    original_materialize = detectors.materialize

    def materialize_spy(df):
        column_sets.append(set(df.columns))
        return original_materialize(df)

    monkeypatch.setattr(detectors, "materialize", materialize_spy)
    return column_sets


def test_value_columns_are_not_materialized_with_feature_vectors(
    spark, tiny_tables, stored_columns
):
    assert consensus.anomaly_summary(spark, tiny_tables).first().lof_count == 25
    assert sum("area" in columns for columns in stored_columns) == 1


def test_detector_rates_do_not_materialize_value_columns(
    spark, tiny_tables, stored_columns
):
    rates = audit.detector_rates(spark, tiny_tables).collect()
    assert [rate.total_evaluated for rate in rates] == [1_000] * 5
    assert set.union(*stored_columns).isdisjoint(VALUE_COLUMNS)
