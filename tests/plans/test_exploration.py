"""Tests for approximation error bounds and the outputs of exploration and dashboard jobs."""

import numpy as np

from sheafline.columns import MEASURES
from sheafline.plans.dashboard import browser, filtered, overview
from sheafline.plans.exploration import profiles, shapes
from tests.support import (
    to_sorted_pandas,
    make_crop_record,
    read_csv,
    read_json_lines,
    read_report,
    view,
    write_table,
)


def test_density_curves_match_exact_kde_within_tolerance(spark, small_tables):
    curves = to_sorted_pandas(shapes.density_curves(spark, small_tables), "point_no")
    records = view(small_tables, "clean")
    for name in MEASURES:
        curve = curves[curves["feature"] == name]
        values = records[name].to_numpy()
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve["x"], grid)
        np.testing.assert_allclose(curve["density"], exact, atol=exact.max() / 1_000)


def test_approx_quantiles_are_within_rank_error(spark, small_tables):
    records = view(small_tables, "tidy")
    actual = profiles.approx_measure_quantiles(spark, small_tables).collect()
    assert len(actual) == 20
    for name, pct, count, estimate in actual:
        values = records[name].dropna()
        assert count == len(values) and (values == estimate).any()
        assert (
            (values < estimate).mean() - 0.001
            <= pct / 100
            <= (values <= estimate).mean() + 0.001
        )


def test_approx_distinct_counts_are_within_relative_error(spark, small_tables):
    records = view(small_tables, "tidy")
    actual = profiles.approx_distinct_counts(spark, small_tables).collect()
    assert len(actual) == 10
    for name, count, estimate in actual:
        assert (
            count == records[name].count()
            and abs(estimate / records[name].nunique() - 1) < 0.02
        )


def test_exploration_and_dashboard_summary_write_chart_data(
    spark, tiny_tables, tmp_path
):
    ranking = to_sorted_pandas(
        shapes.explore_crop_records(spark, tiny_tables, str(tmp_path)),
        "section",
        "place",
    )
    row_counts = {
        name: len(read_csv(tmp_path / name))
        for name in ("histograms", "densities", "boxes", "correlations")
    }
    assert row_counts == {
        "histograms": 150,
        "densities": 1_000,
        "boxes": 5,
        "correlations": 36,
    }
    top_crops = read_report(tmp_path / "summary.json")["top_crops"]
    assert [crop["crop"] for crop in top_crops] == list(ranking["label"][-10:])

    summary = overview.dashboard_summary(spark, tiny_tables, str(tmp_path)).first()
    charts = read_report(tmp_path / "dashboard.json")["charts"]
    assert charts["yield_histogram"]["values"] == summary.yield_counts
    assert all(
        len(chart["labels"]) == len(chart["values"]) for chart in charts.values()
    )


def test_browser_paginates_and_reports_rejected_searches(spark, tmp_path):
    write_table(
        tmp_path,
        "crop_records",
        [make_crop_record(n, area=np.inf if n % 2 else 1.0) for n in range(9)],
    )
    searches = [
        {
            "search_id": 1,
            "search_text": " OATS n",
            "row_filter": "missing",
            "page_no": 2,
            "page_size": 3,
        },
        {"search_id": 2, "search_text": "oats("},
        {"search_id": 3, "page_size": 0},
        {"search_id": 4, "page_no": 2},
    ]
    pages_df = browser.browse_records(
        spark, write_table(tmp_path, "record_searches", searches), str(tmp_path)
    )
    assert sorted(pages_df.collect()) == [(1, 2, 3, 4, 2, [7]), (4, 2, 20, 9, 1, [])]
    (record,) = read_json_lines(tmp_path / "pages")
    assert (record["record_id"], record["area"], "production" in record) == (
        7,
        None,
        False,
    )
    assert [
        s["search_id"]
        for s in read_report(tmp_path / "rejected_searches.json")["searches"]
    ] == [2, 3]


def test_export_is_partitioned_by_filter_id(spark, tmp_path):
    write_table(
        tmp_path,
        "crop_records",
        [make_crop_record(1, crop='Pé, "a"'), make_crop_record(2, area=None)],
    )
    filters = [
        {"filter_id": 1, "search_text": "PÉ"},
        {"filter_id": 2, "search_text": "["},
        {"filter_id": 3, "state": "All"},
    ]
    filtered.export_filtered_records(
        spark, write_table(tmp_path, "dashboard_filters", filters), str(tmp_path)
    )
    assert read_csv(tmp_path / "records/filter_id=1")["crop"].tolist() == ['Pé, "a"']
    assert len(read_csv(tmp_path / "records/filter_id=3")) == 2
    assert read_report(tmp_path / "rejected_filters.json")["invalid_patterns"] == [
        filters[1]
    ]
