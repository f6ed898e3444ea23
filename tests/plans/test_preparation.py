"""Tests for CSV ingestion, the materialised clean table and model feature matrices."""

import csv

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sheafline.columns import CATEGORICAL_FEATURES, NUMERIC_COLUMNS
from sheafline.plans.preparation import features, ingest
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    make_crop_record,
    is_training,
    read_csv,
    read_report,
    run_sql,
    view,
    write_table,
)

HEADER = "Crop,Crop_Year,Season,State,Area,Annual_Rainfall,Fertilizer,Pesticide,Yield"

# Synthetic CSV files in which most lines are deliberately malformed.
DELIVERIES = [
    [
        f"\ufeff{HEADER}\r",
        '"Pea, ""split""",2019.0, Wet\xa0,North,1,2,3,-1,1.25e+01\r',
        HEADER,
        "",
        "Oats,2019,Wet,North,1,2,3,4",
        "Oats,2019,Wet,North,1,2,3,4,5,",
        "Oats,2019.5,Wet,North,1,2,3,4,5",
        'Oats,2019,Wet,North,"1,250.00",2,3,4,5',
        "Oats,2019,Wet,North,1e999,2,3,4,5",
        " ,2019,Wet,North,1,2,3,4,5",
    ],
    [
        'Yield ,Remarks,"Pesticide",Fertilizer,Annual_Rainfall,Area,State,Season,Crop_Year, Crop',
        *['5,"late, damp",4,3,2,"1",South,Dry,2020,Rye'] * 2,
    ],
    [HEADER.replace("Yield", "yield"), "Oats,2019,Wet,North,1,2,3,4,5"],
]
EXPECTED_VALID_ROWS = [
    ('Pea, "split"', 2019, "Wet", "North", 1, 2, 3, -1, 12.5),
    *[("Rye", 2020, "Dry", "South", 1, 2, 3, 4, 5)] * 2,
]


def test_lines_are_parsed_with_per_file_headers(spark, tmp_path):
    lines = [
        (file_id, line_no, text)
        for file_id, file_lines in enumerate(DELIVERIES)
        for line_no, text in enumerate(file_lines, 1)
    ]
    lines.append((9, 2, "Headless,2019,Wet,North,1,2,3,4,5"))
    rows = [
        dict(zip(["line_id", "file_id", "line_no", "line_text"], (n, *line)))
        for n, line in enumerate(lines)
    ]
    data_dir = write_table(tmp_path, "crop_csv_lines", reversed(rows))
    for _ in range(2):
        assert (
            sorted(
                ingest.ingest_crop_csv(spark, data_dir, str(tmp_path / "out")).collect()
            )
            == EXPECTED_VALID_ROWS
        )
    assert (
        sorted(map(tuple, read_csv(tmp_path / "out/clean_records").to_numpy()))
        == EXPECTED_VALID_ROWS
    )
    assert read_report(tmp_path / "out/ingest.json") == {
        "rows_read": 13,
        "rows_dropped": 10,
    }
    assert len(read_csv(tmp_path / "out/outlier_report")) == 5


def test_ingests_csv_files_split_across_partitions(spark, tmp_path):
    for file_id, lines in enumerate(DELIVERIES):
        (tmp_path / f"{file_id}.csv").write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    assert (
        sorted(ingest.ingest_csv_files(session, str(tmp_path)).collect())
        == EXPECTED_VALID_ROWS
    )


def test_ingestion_matches_csv_module(spark, small_tables):
    lines = run_sql(
        small_tables,
        "SELECT list(line_text ORDER BY line_no) FROM crop_csv_lines GROUP BY file_id",
    )
    file_dfs = []
    for file_lines in lines[0].to_pylist():
        header, *rows = (
            [f.strip() for f in row]
            for row in csv.reader(t.lstrip("\ufeff") for t in file_lines)
        )
        file_dfs.append(
            pd.DataFrame(
                [row for row in rows if len(row) == len(header)], columns=header
            )
        )
    table = pd.concat(file_dfs)[list(ingest.CSV_NAMES.values())].set_axis(
        list(ingest.CSV_NAMES), axis=1
    )
    table[list(NUMERIC_COLUMNS)] = table[list(NUMERIC_COLUMNS)].apply(
        pd.to_numeric, errors="coerce"
    )
    is_valid = np.isfinite(table[list(NUMERIC_COLUMNS)]).all(axis=1) & (
        table[list(CATEGORICAL_FEATURES)] != ""
    ).all(axis=1)
    is_valid &= table["crop_year"] % 1 == 0
    expected = (
        table[is_valid]
        .astype({"crop_year": int})
        .sort_values(list(table), ignore_index=True)
    )
    actual = to_sorted_pandas(ingest.ingest_crop_csv(spark, small_tables), *table)
    assert_same_rows(pa.table(actual), pa.table(expected))


def test_clean_table_is_rebuilt_only_when_forced_or_partially_written(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "crop_records",
        [make_crop_record(1, production=None), make_crop_record(2, state="\t")],
    )
    store_dir = tmp_path / "store"

    def load_record_ids(rebuild: bool = False) -> list[int]:
        return sorted(
            row[0]
            for row in ingest.load_cleaned_records(
                spark, data_dir, str(store_dir), rebuild
            ).collect()
        )

    assert (
        load_record_ids() == [1]
        and read_report(store_dir / "cleaning.json")["rows_dropped"] == 1
    )
    write_table(tmp_path, "crop_records", [make_crop_record(3)])
    assert load_record_ids() == [1]
    assert load_record_ids(rebuild=True) == [1, 3]
    write_table(tmp_path, "crop_records", [make_crop_record(4)])
    (store_dir / "clean_records/_SUCCESS").unlink()
    assert load_record_ids() == [1, 3, 4]


def test_default_store_is_invalidated_when_source_records_change(spark, tmp_path):
    for count in (1, 2):
        data_dir = write_table(tmp_path, "crop_records", [make_crop_record(count)])
        assert ingest.load_cleaned_records(spark, data_dir).count() == count


def test_model_matrices(spark, tiny_tables, tmp_path):
    records = view(tiny_tables, "tidy")
    records = records.fillna(records[list(NUMERIC_COLUMNS)].median())
    is_train = is_training(records)
    encoded = brute_force.one_hot_encode(records, is_train, drop_first=True)
    actual = to_sorted_pandas(
        features.prepare_model_matrices(spark, tiny_tables, str(tmp_path)), "record_id"
    )
    assert ((actual["split_name"] == "train") == is_train).all()
    np.testing.assert_allclose(actual["crop_yield"], records["crop_yield"])
    np.testing.assert_allclose(
        np.stack(actual["standard"]),
        brute_force.impute_and_standardise(encoded, is_train),
    )
    np.testing.assert_allclose(
        np.stack(actual["minmax"]),
        (encoded - encoded[is_train].min()) / np.ptp(encoded[is_train], axis=0),
    )
    assert read_csv(tmp_path / "feature_names")["feature"].tolist() == list(encoded)


def test_train_and_test_partitions_are_independently_readable(
    spark, tiny_tables, tmp_path
):
    features.split_train_test(spark, tiny_tables, str(tmp_path))
    features.scale_numeric_splits(spark, tiny_tables, str(tmp_path))
    assert pd.read_parquet(tmp_path / "records/split_name=test").shape == (300, 12)
    area = pd.read_parquet(tmp_path / "standardised/split_name=train")["area"]
    assert (area.mean(), area.std(ddof=0)) == pytest.approx((0, 1))
    area_stats = read_report(tmp_path / "scaling.json")["area"]
    assert list(area_stats.values()) == pytest.approx([0, 1, 0, 1], abs=1e-12)
