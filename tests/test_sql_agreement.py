"""Test that every job with a reference SQL query matches DuckDB's result for that query."""

import math

import pytest

from sheafline.catalog import JOBS
from sheafline.plans.statements import load_job_sql
from tests.support import NOON, assert_same_rows, make_crop_record, run_sql, write_table

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory) -> str:
    """Write small tables of dirty synthetic data; a third of the crop records differ only by ID."""
    data_dir = tmp_path_factory.mktemp("odd")
    edge_cases = [
        {"crop": " Oats\t", "area": 0.0, "crop_yield": 0.0},
        {
            "crop": "oats",
            "area": -0.0,
            "annual_rainfall": 1800.0,
            "fertilizer": 400_000.0,
        },
        {"crop": "Pé", "season": "Dry\xa0", "crop_yield": 4_000.0, "pesticide": -1.0},
        {
            "crop": "Pé",
            "state": "\uff33outh",
            "annual_rainfall": 750.0,
            "crop_yield": 3.0,
        },
        {
            "state": "\U0001f33e",
            "crop_year": 2001,
            "production": None,
            "crop_yield": 3.0,
        },
        {"crop": "", "crop_yield": 0.05},
        {"season": " ", "area": math.inf},
        {"fertilizer": math.nan},
        {"fertilizer": None},
        dict.fromkeys(make_crop_record(0).keys() - {"record_id", "reported_at"}),
    ]
    rows = [
        make_crop_record(7 * n - 30, **overrides)
        for n, overrides in enumerate(edge_cases * 2 + [{}] * 10)
    ]
    write_table(data_dir, "crop_records", rows[13:])
    write_table(data_dir, "crop_records", rows[:13])
    filters = [
        {"filter_id": 1},
        {"filter_id": 2, "max_area": 0.0},
        {"filter_id": 3, "crop": ""},
    ]
    write_table(data_dir, "dashboard_filters", filters)
    write_table(data_dir, "record_searches", [{"search_id": 1, "search_text": "^ |PÉ"}])
    request = {
        "request_id": 1,
        "kind": "recommend",
        "received_at": NOON,
        "state": "NORTH ",
    }
    return write_table(data_dir, "farm_requests", [request] * 2)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, load_job_sql(JOBS[name]))
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, data_dir).toArrow(), expected)
