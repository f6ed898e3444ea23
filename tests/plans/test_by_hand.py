"""Test summaries of twelve synthetic crop records against hand-computed values."""

import hashlib
import math

import numpy as np
import pytest

from sheafline.catalog import JOBS
from tests.support import make_crop_record, write_table

# IDs are sorted by sampling hash, so the first rows below form the holdout set.
IDS = sorted(range(1, 13), key=lambda n: hashlib.md5(b"42:%d" % n).hexdigest())
COLUMNS = (
    "crop",
    "season",
    "crop_year",
    "area",
    "annual_rainfall",
    "fertilizer",
    "crop_yield",
)
CROP_RECORDS = [
    ("Oats", "Wet", 2020, 10.0, 500.0, 30_000.0, 1.0),
    ("Rye", "Wet", 2020, 20.0, 600.0, 30_000.0, 9.0),
    ("Oats", "Wet", 2020, 30.0, 750.0, 30_000.0, 2.0),
    ("Oats", "Wet", 2021, 40.0, 1_000.0, 30_000.0, 2.0),
    ("Oats", "Dry", 2021, 50.0, 1_000.0, 30_000.0, 3.0),
    (" Oats", "Dry", 2023, 60.0, 1_000.0, 30_000.0, 5.0),
    ("Rye", "Dry", 2021, 70.0, 1_000.0, 30_000.0, 4.0),
    ("Rye", "Dry", 2021, 80.0, 1_800.0, 399_999.0, 6.0),
    ("Rye", "Dry", 2021, 90.0, 1_800.0, 400_000.0, 7.0),
    ("Rye", "Dry", 2021, 550.0, 2_000.0, 400_000.0, 11.0),
    ("Rye", "Wet", 2021, math.inf, None, 30_000.0, None),
    ("", None, 2021, None, None, 30_000.0, math.nan),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a helper that runs a job, then filters, selects and sorts its output rows."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    records = [
        make_crop_record(n, **dict(zip(COLUMNS, values)))
        for n, values in zip(IDS, CROP_RECORDS)
    ]
    write_table(data_dir, "crop_records", records)
    filters = [{"crop": "Oats", "min_area": 30.0}, {"season": "Wet"}, {"crop": "oats"}]
    write_table(
        data_dir,
        "dashboard_filters",
        [{"filter_id": n, **f} for n, f in enumerate(filters)],
    )

    def run_job(name: str, columns: str, condition: str = "true") -> list[tuple]:
        result = (
            JOBS[name](spark, str(data_dir)).filter(condition).select(columns.split())
        )
        return sorted(map(tuple, result.collect()))

    return run_job


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_sample_head_and_tail(run):
    assert run("sample_records", "place record_id") == list(enumerate(IDS, 1))
    assert run("sample_records", "crop area", "place IN (6, 11)") == [
        (" Oats", 60),
        ("Rye", None),
    ]
    assert run("first_and_last_records", "side place record_id") == [
        *(("head", position, position) for position in range(1, 6)),
        *(("tail", position, 7 + position) for position in range(1, 6)),
    ]


def test_imputes_missing_values_with_training_medians(run):
    assert run("impute_training_medians", "area", "split_name = 'test'") == [
        (10,),
        (20,),
        (30,),
    ]
    imputed = run(
        "impute_training_medians",
        "area annual_rainfall filled_count",
        "filled_count > 0",
    )
    assert imputed == [(70, 1_000, 2)] * 2


def test_column_profiles_and_category_counts(run):
    columns = "present_count missing_count mean std min_value q25 q50 q75 max_value"
    assert run(
        "profile_crop_records", columns, "column_name = 'crop_yield'"
    ) == approx_rows((10, 2, 5, math.sqrt(96 / 9), 1, 2.25, 4.5, 6.75, 11))
    assert run("profile_crop_records", columns, "column_name = 'crop'") == [
        (11, 1, *[None] * 7)
    ]
    count_columns = "place label record_count distinct_values total_records"
    assert run("category_overview", count_columns, "column_name = 'crop'") == [
        (1, "Rye", 6, 4, 12),
        (2, "Oats", 4, 4, 12),
        (3, "", 1, 4, 12),
        (4, " Oats", 1, 4, 12),
    ]


def test_histograms_and_binned_rates(run):
    columns = "bin_no bin_low record_count density"
    assert run(
        "measure_histograms", columns, "feature = 'annual_rainfall' AND density > 0"
    ) == approx_rows(
        (0, 500, 1, 0.002),
        (2, 600, 1, 0.002),
        (5, 750, 1, 0.002),
        (10, 1_000, 4, 0.008),
        (26, 1_800, 2, 0.004),
        (29, 1_950, 1, 0.002),
    )
    assert run(
        "high_yield_rate_by_rainfall", "bin_no midpoint record_count high_rate"
    ) == [
        (1, 550, 2, 0.5),
        (3, 750, 1, 0),
        (5, 950, 4, 0.25),
        (13, 1_750, 2, 1),
        (15, 1_950, 1, 1),
    ]


def test_filtered_views(run):
    columns = (
        "filter_id record_count mean_yield mean_rainfall total_area completeness_pct"
    )
    assert run("filtered_dashboard", columns) == approx_rows(
        (0, 4, 3, 937.5, 180, 100),
        (1, 5, 3.5, 712.5, 100, 100 * 42 / 45),
        (2, 0, *[None] * 4),
    )
    assert run(
        "filtered_season_shares", "filter_id season record_pct area_pct"
    ) == approx_rows(
        (0, "Dry", 50, 1_100 / 18), (0, "Wet", 50, 700 / 18), (1, "Wet", 100, 100)
    )
    columns = "dimension place label mean_yield record_count"
    assert run("filtered_top_groups", columns, "filter_id = 1") == [
        ("crop", 1, "Rye", 9, 1),
        ("crop", 2, "Oats", 5 / 3, 3),
        ("state", 1, "North", 3.5, 4),
    ]
    non_empty_filter = "filter_id = 0 AND record_count > 0"
    bins = run("filtered_yield_histograms", "bin_no record_count", non_empty_filter)
    assert bins == [(0, 2), (13, 1), (39, 1)]
    sampled = run("filtered_scatter_samples", "place record_id", "filter_id = 0")
    assert sampled == list(enumerate(IDS[2:6], 1))


def test_per_crop_baseline_metrics(run):
    # Predicted yields are 3 for Oats and 7 for Rye; the actual holdout yields are 1 and 9.
    assert run("regression_metrics", "test_rows r2 mse rmse mae") == [
        (2, 0.75, 4, 2, 2)
    ]
    # In the training set, 25% of Oats and 75% of Rye records reach the median yield of 4.5.
    assert run(
        "classification_metrics", "test_rows accuracy roc_auc log_loss"
    ) == approx_rows((2, 1, 1, -math.log(0.75)))


def test_tied_probabilities_predict_standard_class(spark, tmp_path):
    yields = [("New", 9.0), ("Oats", 1.0), ("Oats", 1.0)] + [
        ("Oats", 1.0),
        ("Oats", 9.0),
    ] * 4
    yields += [("Rye", 9.0)]
    records = [
        make_crop_record(n, crop=c, crop_yield=y) for n, (c, y) in zip(IDS, yields)
    ]
    data_dir = write_table(tmp_path, "crop_records", records)
    metrics = JOBS["classification_metrics"](spark, data_dir).collect()
    assert list(map(tuple, metrics)) == approx_rows((3, 2 / 3, 0.5, math.log(2)))
    assert sorted(
        map(tuple, JOBS["classification_report"](spark, data_dir).collect())
    ) == approx_rows(
        ("High Yield", 0, 0, 0, 1),
        ("Standard Yield", 2 / 3, 1, 0.8, 2),
        ("macro avg", 1 / 3, 0.5, 0.4, 3),
        ("weighted avg", 4 / 9, 2 / 3, 1.6 / 3, 3),
    )


def test_zone_profiles_at_threshold_boundaries(run):
    std = np.std([5, 22 / 6, 9], ddof=1)
    columns = "zone_name record_count record_pct mean_value z_score"
    assert run("zone_profiles", columns, "feature = 'crop_yield'") == approx_rows(
        ("arid", 2, 20, 5, (5 - 53 / 9) / std),
        ("balanced", 6, 60, 22 / 6, (22 / 6 - 53 / 9) / std),
        ("intensive", 2, 20, 9, (9 - 53 / 9) / std),
    )


def test_diagnostics_and_outliers(run):
    # After imputing two missing areas with the median (55), the quartiles are 37.5 and 72.5.
    first_and_missing_filter = f"record_id IN ({IDS[0]}, {IDS[10]})"
    scaled = run(
        "diagnostic_features", "area_scaled fertilizer_per_ha", first_and_missing_filter
    )
    assert scaled == approx_rows((-45 / 35, 3_000), (0, None))
    # Only the area of 550 falls outside its outlier bounds.
    columns = "flagged_count normal_mean flagged_mean deviation_pct"
    assert run("outlier_deviation_profile", columns, "feature = 'area'") == [
        (1, 50, 550, 1_000)
    ]


def test_yearly_trends_lag_by_exactly_one_year(run):
    columns = "crop_year record_count total_area total_production mean_yield fertilizer_per_ha"
    assert run(
        "yearly_trends", f"{columns} previous_yield", "label = 'Oats'"
    ) == approx_rows(
        (2020, 2, 40, 400, 1.5, 1_500, None),
        (2021, 2, 90, 400, 2.5, 2_000 / 3, 1.5),
        (2023, 1, 60, 200, 5, 500, None),
    )
    columns = "dimension label record_count mean_rainfall"
    assert run("yearly_trends", columns, "crop_year = 2020") == approx_rows(
        ("all", "", 3, 1_850 / 3),
        ("crop", "Oats", 2, 625),
        ("crop", "Rye", 1, 600),
        ("state", "North", 3, 1_850 / 3),
    )


def test_distances_between_profiles(spark, tmp_path):
    # Area and rainfall each have two distinct values, which standardise to -1 and 1.
    rows = [
        ("b", "Wet", 1, 5),
        ("B", "Wet", 3, 5),
        ("b", "Dry", 1, 7),
        ("b", "Dry", 3, 7),
    ]
    columns = ("state", "season", "area", "annual_rainfall")
    records = [
        make_crop_record(n, **dict(zip(columns, row))) for n, row in enumerate(rows)
    ]
    result = JOBS["profile_distances"](
        spark, write_table(tmp_path, "crop_records", records)
    )
    assert sorted(map(tuple, result.collect())) == approx_rows(
        ("B", "Wet", "b", "Dry", 5**0.5),
        ("B", "Wet", "b", "Wet", 2),
        ("b", "Dry", "b", "Wet", 5**0.5),
    )


def test_pca_retains_two_components_for_two_independent_factors(spark, tmp_path):
    # Area, rainfall and pesticide are perfectly correlated; fertilizer is strongly anticorrelated.
    signs = [(a, b) for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    records = [
        make_crop_record(
            n,
            area=a,
            annual_rainfall=a,
            pesticide=a,
            fertilizer=7 * b - 24 * a,
            crop_yield=b,
        )
        for n, (a, b) in enumerate(signs)
    ]
    result = JOBS["principal_components"](
        spark, write_table(tmp_path, "crop_records", records)
    )
    first, second, *rest = result.orderBy("component").collect()
    assert (first.counterweight, second.counterweight) == ("fertilizer", None)
    assert second.driver == "crop_yield"
    assert [row.kaiser_keep for row in (first, second, *rest)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert 0.75 < first.cumulative_ratio < 0.8 and (
        first.needed_80,
        first.needed_95,
    ) == (2, 2)


def test_personas_are_named_by_yield_rank(spark, tmp_path):
    records = [
        make_crop_record(n, crop_yield=[5.0, 90.0, 40.0][n % 3]) for n in range(9)
    ]
    result = JOBS["kmeans_personas"](
        spark, write_table(tmp_path, "crop_records", records)
    )
    assert sorted(result.filter("record_id < 3").collect()) == [
        (0, 3, "Arid / Moisture-Deficit Agro-Zone"),
        (1, 1, "High-Yield Intensive Agro-Zone"),
        (2, 2, "Rainfed Balanced Agro-Zone"),
    ]


def test_literal_search_does_not_interpret_regex_metacharacters(spark, tmp_path):
    records = [
        make_crop_record(9, crop="Flax(fibre) "),
        make_crop_record(2, crop="FLAX(Fibre)", area=None),
    ]
    records += [make_crop_record(5)]
    searches = [
        {"search_text": " flax(fibre) north", "page_size": 0},
        {"search_text": "(", "row_filter": "cleaned"},
        {"search_text": "o.ts"},
        {"row_filter": "missing"},
    ]
    searches = [{"search_id": n, **search} for n, search in enumerate(searches)]
    write_table(tmp_path, "record_searches", searches)
    result = JOBS["literal_search"](
        spark, write_table(tmp_path, "crop_records", records)
    )
    assert sorted(result.collect()) == [
        (0, 2, 1, 2),
        (0, 9, 2, 2),
        (1, 9, 1, 1),
        (3, 2, 1, 1),
    ]


def test_encodes_high_cardinality_categories(spark, tmp_path, tiny_tasks):
    records = [make_crop_record(n, crop=f"{n % 5_000:04}") for n in range(6_000)]
    result = JOBS["encode_categories"](
        spark, write_table(tmp_path, "crop_records", records)
    )
    assert sorted(row[:3] for row in result.collect()) == [
        (n, 5_002, [n % 5_000, 5_000, 5_001]) for n in range(6_000)
    ]
