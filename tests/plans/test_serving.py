"""Tests for the scoring jobs, using synthetic training data with known random forest predictions.

Cane yields 50 and Millet 0. Oats yield 2, or 3 with over 100,000 kg of fertilizer.
"""

import itertools
import json
import math

import numpy as np
import pandas as pd
import pytest
from sheafline.plans.serving import (
    crops,
    dosage,
    explanations,
    routes,
    what_if,
)
from sheafline.streaming import arrivals
from tests import brute_force
from tests.support import (
    NOON,
    to_sorted_pandas,
    make_crop_record,
    read_csv,
    read_json_lines,
    run_sql,
    write_table,
)


def make_historical_records() -> list[dict]:
    templates = [
        {"crop": "Oats ", "fertilizer": 100_000.0, "crop_yield": 2.0},
        {"crop": "Oats", "fertilizer": 200_000.0, "crop_yield": 3.0},
        *(
            {"crop": "Millet", "fertilizer": dose, "crop_yield": 0.0}
            for dose in (1e5, 2e5)
        ),
        *(
            {"crop": "Cane", "fertilizer": dose, "crop_yield": 50.0}
            for dose in (1e5, 2e5)
        ),
    ]
    incomplete = [
        make_crop_record(900, crop="Teff", season="Dry", area=None),
        make_crop_record(901, crop=" ", state="Void"),
    ]
    return [
        make_crop_record(n, **templates[n % len(templates)]) for n in range(300)
    ] + incomplete


def make_request(request_id: int, kind: str, **inputs) -> dict:
    return {"request_id": request_id, "kind": kind, "received_at": NOON, **inputs}


@pytest.fixture
def given(tmp_path):
    """Write the historical records and provide a table writer that returns the data directory."""
    write_table(tmp_path, "crop_records", make_historical_records())
    return lambda name, rows: write_table(tmp_path, name, rows)


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("store"))


def test_predictions_zones_and_tips_at_thresholds(spark, given, store):
    requests = [
        make_request(
            1,
            "predict",
            crop="\tCane",
            area=0.5,
            annual_rainfall=1800.0,
            fertilizer=400_000.0,
        ),
        make_request(
            2,
            "predict",
            crop="Millet",
            state=" ",
            area=math.nan,
            annual_rainfall=699.0,
            fertilizer=35_000.0,
        ),
        make_request(
            3, "predict", crop="Oats", annual_rainfall=2201.0, fertilizer=30_000.0
        ),
        make_request(4, "advisory"),
    ]
    data_dir = given("farm_requests", requests * 2)
    actual = to_sorted_pandas(
        what_if.predict_yield_requests(spark, data_dir, data_dir, store), "request_id"
    )
    assert actual.drop(columns="request_id").to_dict("list") == {
        "crop": ["Cane", "Millet", "Oats"],
        "state": ["Punjab", "", "Punjab"],
        "season": ["Kharif"] * 3,
        "area": [0.5, 1000, 1000],
        "predicted_yield": [50, 0.01, 2],
        "production": [25, 10, 2000],
        "zone_id": [1, 3, 2],
        "rain_tip": [
            "Precipitation Balance",
            "Moisture Management",
            "Drainage Advisory",
        ],
        "fertilizer_per_ha": [400_000, 35, 30],
        "nutrient_tip": [
            "Nutrient Optimization",
            "Nutrient Efficiency",
            "Nutrient Deficiency",
        ],
        "yield_tip": ["Yield Outlook", "Yield Growth", "Yield Growth"],
    }


def test_responses_and_curves_match_sensitivity_formulas(spark, given, store, tmp_path):
    requests = [
        make_request(1, "predict", crop="Oats"),
        make_request(2, "predict", crop="Millet", fertilizer=0.0),
    ]
    data_dir = given("farm_requests", requests)
    curves = to_sorted_pandas(
        what_if.sensitivity_curves(spark, data_dir, store), "point_no"
    )
    grouped_curves = curves.groupby(["request_id", "curve"])
    assert len(grouped_curves) == 5
    for curve, x, factor in [
        ("rain_linear", np.linspace(600, 1800, 5), lambda x: 0.7 + 0.3 * x / 1200),
        (
            "rain_wave",
            np.linspace(480, 2160, 20),
            lambda x: 1 + 0.3 * np.sin((x - 500) / 600),
        ),
        (
            "fertilizer",
            np.linspace(16_000, 160_000, 20),
            lambda x: 0.7 + 0.5 * (x / 80_000) ** 0.4,
        ),
    ]:
        points = grouped_curves.get_group((1, curve))[
            ["x", "factor", "projected_yield"]
        ]
        np.testing.assert_allclose(points.T, [x, factor(x), 2 * factor(x)])
    assert set(grouped_curves.get_group((2, "rain_wave"))["projected_yield"]) == {0.1}

    what_if.predict_yield_requests(spark, data_dir, data_dir, store)
    response = min(
        read_json_lines(tmp_path / "answers"),
        key=lambda document: document["request_id"],
    )
    assert (response["inputs"]["pesticide"], len(response["tips"])) == (600, 3)
    assert [point["x"] for point in response["rainfall_sensitivity"]] == [
        600,
        900,
        1200,
        1500,
        1800,
    ]


def test_advisory_reports_use_utc_regardless_of_session_timezone(
    spark, given, store, tmp_path
):
    subsecond_request = make_request(1, "advisory", crop="Millet", area=0.0) | {
        "received_at": NOON.replace(microsecond=999_999)
    }
    data_dir = given(
        "farm_requests",
        [
            subsecond_request,
            make_request(2, "advisory", crop="Cane", annual_rainfall=1801.0),
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    first, second = sorted(
        what_if.advisory_reports(session, data_dir, data_dir, store).collect()
    )
    assert first[1:3] == ("RPT-1740830400", "2025-03-01 12:00:00")
    assert first[7:] == (80_000, 600, 0.05, 0.05, 0.05, 0, "Rainfed Balanced")
    assert second[7:] == (80, 0.6, 50, 46, 54, 50_000, "High-Yield Intensive")
    assert {
        len(r["advisory"]["recommended_actions"])
        for r in read_json_lines(tmp_path / "reports")
    } == {3}


def test_dosage_recommends_lowest_near_optimal_dose(spark, given, store, tmp_path):
    requests = [
        make_request(1, "optimize", crop="Oats"),
        make_request(2, "optimize", crop="Oats", fertilizer=110_000.0),
        make_request(3, "optimize", crop="Cane", fertilizer=-5.0),
    ]
    data_dir = given("farm_requests", requests * 2)
    actual = to_sorted_pandas(
        dosage.optimize_dosage(spark, data_dir, data_dir, store),
        "request_id",
        "change_pct",
    )
    recommended = actual[actual["is_recommended"]]
    assert len(actual) == 21 and actual["is_peak"].equals(actual["is_recommended"])
    assert recommended["change_pct"].tolist() == [20, 0, -60]
    assert recommended["advice"].tolist() == [
        "Nutrient Boost",
        "Optimal Dosage",
        "Optimize Dosage",
    ]
    np.testing.assert_allclose(
        recommended[["fertilizer_kg", "pesticide_kg"]],
        [[108_000, 728], [110_000, 700], [0, 616]],
    )
    first = min(
        read_json_lines(tmp_path / "recommendations"),
        key=lambda document: document["request_id"],
    )
    assert (first["baseline_yield"], len(first["curve"])) == (pytest.approx(2), 7)
    assert (
        first["summary"]
        == "Nutrient Boost: apply 108,000 kg of fertilizer (+20%) for a predicted 3.00 t/ha."
    )


def test_candidates_fall_back_to_broader_matches_and_are_ranked(spark, given, store):
    requests = [
        make_request(
            1, "recommend", state=" NORTH", season="wet", annual_rainfall=500.0
        ),
        make_request(2, "recommend", state="north"),
        make_request(3, "recommend", state="Void", season="Wet"),
    ]
    data_dir = given("farm_requests", requests * 2)
    all_crops = ["Oats", "Millet", "Cane", "Teff"]
    expected = [
        (1, "state_season", all_crops[:3]),
        (2, "state", all_crops),
        (3, "any", all_crops),
    ]
    assert sorted(crops.eligible_crops(spark, data_dir).collect()) == expected
    assert sorted(crops.recommend_crops(spark, data_dir, store).collect())[:3] == [
        (1, 1, "Cane", 50, 50_000, 100, "Highest Yielding", 3),
        (1, 2, "Oats", 2, 2_000, 4, "Highly Recommended", 3),
        (1, 3, "Millet", 0.05, 50, 0.1, "Highly Recommended", 3),
    ]


def test_ranking_ties_are_broken_by_first_occurrence(spark, tmp_path):
    write_table(
        tmp_path,
        "crop_records",
        [make_crop_record(n, crop=f"crop {99 - n}") for n in range(20)],
    )
    data_dir = write_table(tmp_path, "farm_requests", [make_request(1, "recommend")])
    actual = to_sorted_pandas(crops.recommend_crops(spark, data_dir), "place")
    assert actual["crop"].tolist() == [f"crop {99 - n}" for n in range(8)] and set(
        actual["candidates"]
    ) == {15}
    assert actual["badge"].tolist() == ["Highest Yielding"] + ["Water-Resilient"] * 7


def test_eligible_crops_default_to_staples_without_history(spark, tmp_path):
    write_table(tmp_path, "crop_records", [make_crop_record(1, crop="")])
    data_dir = write_table(tmp_path, "farm_requests", [make_request(1, "recommend")])
    assert crops.eligible_crops(spark, data_dir).collect() == [
        (1, "default", list(crops.STAPLE_CROPS))
    ]


# Synthetic request bodies, most deliberately invalid, mapped to their expected validation results.
REQUEST_BODY_CASES = {
    None: ("malformed", None, None),
    "": ("malformed", None, None),
    "[{}]": ("malformed", None, None),
    "null": ("malformed", None, None),
    '{"records": [{"area": 1}': ("malformed", None, None),
    '{"records": [{}]} trailing': ("malformed", None, None),
    '{"records": [{}]}, "end"': ("malformed", None, None),
    "{'records': [{}]}": ("malformed", None, None),
    '{"Records": [{}]}': ("empty", None, None),
    '{"records": null}': ("empty", None, None),
    ' {"records": []} ': ("empty", None, None),
    '{"records": {}}': ("invalid", None, None),
    '{"records": "[{}]"}': ("invalid", None, None),
    '{"records": [{}, 3]}': ("invalid", None, None),
    '{"records": [null]}': ("invalid", None, None),
    '{"records": [{"area": ""}]}': ("invalid", None, None),
    '{"records": [{"area": true}]}': ("invalid", None, None),
    '{"records": [{"area": [1]}]}': ("invalid", None, None),
    '{"records": [{"area": 1e999}]}': ("invalid", None, None),
    '{"records": [{}, {"Area": "12 ha", "area": 12}]}': ("invalid", None, None),
    '{"records": [{"Area": 12, "area": "12 ha", "AREA": "x"}]}': ("ok", 1, 7),
    '{"records": [{"Area": 0.0, "Crop": "", "state": null}, {"Area": "0", "crop": ""}]}': (
        "ok",
        2,
        14,
    ),
    '{"records": [{"Area": 0e0, "Pesticide": -0, "Crop_Year": " 2e3 "}]}': ("ok", 1, 7),
    '{"note": 1, "note": 2, "records": [{"area": "unreadable", "area": 1}]}': (
        "ok",
        1,
        7,
    ),
    '{"records": [{"crop_year": 3e10}]}': ("invalid", None, None),
}


def make_batches(bodies) -> list[dict]:
    return [
        {"batch_id": n, "received_at": NOON, "body": body}
        for n, body in enumerate(bodies)
    ] * 2


def test_coaching_tips_use_rule_set_thresholds_and_include_values(spark, given, store):
    requests = [
        make_request(
            1, "predict", crop="Cane", annual_rainfall=2_500.0, fertilizer=30_000.0
        ),
        make_request(
            2,
            "predict",
            crop="Oats",
            annual_rainfall=699.94,
            fertilizer=251.0,
            area=0.0,
        ),
    ]
    data_dir = given("farm_requests", requests)
    actual = sorted(explanations.coaching_tips(spark, data_dir, store).collect())
    assert [row[1:-1] for row in actual] == [
        ("persona", 2_500, "normal", 30, "low", 50, "normal"),
        ("scoring", 2_500, "high", 30, "low", 50, "high"),
        ("view", 2_500, "high", 30, "normal", 50, None),
        ("persona", 699.94, "low", None, None, 2, "normal"),
        ("scoring", 699.94, "low", 251, "high", 2, "normal"),
        ("view", 699.94, "low", 251, "high", 2, None),
    ]
    assert [len(row.tips) for row in actual] == [3, 3, 2, 2, 3, 2]
    assert all(
        map(str.__contains__, actual[1].tips, ["2500.0 mm", "30.0 kg/ha", "50.00 t/ha"])
    )


def test_resumed_stream_scores_with_original_model(spark, given):
    for run_no in (1, 2):
        data_dir = given(
            "farm_requests", [make_request(run_no, "predict", crop="Cane")]
        )
        predictions = arrivals.stream_score_requests(
            spark, data_dir, data_dir
        ).collect()
        given(
            "crop_records",
            [make_crop_record(1_000 * run_no + n, crop="Cane") for n in range(99)],
        )
    assert [row.predicted_yield for row in predictions] == [50, 50]


def test_stream_scores_requests_exactly_once_across_restarts(spark, given, store):
    first = make_request(1, "predict", crop="Cane")
    second = make_request(2, "predict", crop="Oats")
    for requests in ([first, first, make_request(3, "optimize")], [second, first], []):
        data_dir = given("farm_requests", requests)
        stream_df = arrivals.stream_score_requests(
            spark, data_dir, data_dir, store
        ).drop("received_at")
    batch_df = what_if.predict_yield_requests(spark, data_dir, None, store).select(
        stream_df.columns
    )
    assert (
        sorted(stream_df.collect()) == sorted(batch_df.collect())
        and stream_df.count() == 2
    )


def test_least_cost_paths_match_brute_force(spark, small_tables):
    valid_edges_sql = (
        "SELECT src_node, dst_node, min(weight) FROM route_edges"
        " WHERE isfinite(weight) AND weight >= 0 GROUP BY ALL"
    )
    edges = [
        tuple(edge.values())
        for edge in run_sql(small_tables, valid_edges_sql).to_pylist()
    ]
    weights = {edge[:2]: edge[2] for edge in edges}
    actual = routes.least_cost_paths(spark, small_tables).collect()
    costs = {
        goal: brute_force.shortest_path_costs(goal, edges)
        for goal in {route.goal_node for route in actual}
    }
    assert len(actual) == len(run_sql(small_tables, "FROM route_requests"))
    for _, start, goal, reachable, cost, path in actual:
        assert (reachable, cost, path is not None) == (
            start in costs[goal],
            costs[goal].get(start),
            reachable,
        )
        if reachable:
            assert (
                path[0],
                path[-1],
                sum(map(weights.get, itertools.pairwise(path))),
            ) == (
                start,
                goal,
                cost,
            )
