"""Samples, splits, encodings and scaled matrices for modelling."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit

from sheafline.columns import (
    CATEGORICAL_FEATURES,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    RECORD_ID,
    TARGET,
    VALUE_COLUMNS,
)
from sheafline.operators.bounded import balanced, create_local_dataframe
from sheafline.operators.cleaning import missing_count, missing_to_null
from sheafline.operators.encoding import FeatureSpace, fit_categories
from sheafline.operators.level_tables import LevelTable
from sheafline.operators.quantiles import exact_medians
from sheafline.operators.sampling import (
    SPLIT,
    exact_sample,
    materialize_with_split,
    training_rows,
    with_split,
)
from sheafline.operators.scaling import Scaler, column_moments, fill_nulls
from sheafline.plans.records import clean_records, raw_records, tidy_records
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore

SAMPLE_SIZE = 5_000


def sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 5,000 records; a smaller sample would be a prefix of it."""
    sample = exact_sample(raw_records(spark, data_dir), RECORD_ID, SAMPLE_SIZE)
    return missing_to_null(sample, NUMERIC_COLUMNS).select(
        RECORD_ID, "place", *VALUE_COLUMNS
    )


def split_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all raw records 70/30 with exact sizes, and write ``records`` partitioned by split."""
    split_df = with_split(raw_records(spark, data_dir), RECORD_ID, Fraction(3, 10))
    return (
        OutputStore(spark, output_dir)
        .table("records", split_df, [SPLIT])
        .select(RECORD_ID, SPLIT)
    )


def impute_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in both splits with the training set medians."""
    records = with_split(tidy_records(spark, data_dir), RECORD_ID)
    medians = exact_medians(training_rows(records), NUMERIC_FEATURES)
    imputed = fill_nulls(
        records.withColumn("gaps", missing_count(records, NUMERIC_FEATURES)), medians
    )
    imputed_count = col("gaps") - missing_count(imputed, NUMERIC_FEATURES)
    return imputed.select(
        RECORD_ID, SPLIT, *NUMERIC_FEATURES, imputed_count.alias("filled_count")
    )


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode crop, season and state, and write the ordered ``feature_names``."""
    records = clean_records(spark, data_dir)
    encoder = LevelTable.fit(records, CATEGORICAL_FEATURES)
    prefixes = lit([f"{column.title()}_" for column in CATEGORICAL_FEATURES])
    feature = concat(prefixes[col("axis")], "level").alias("feature")
    feature_names = encoder.levels.table.select("position", feature).orderBy("position")
    OutputStore(spark, output_dir).csv("feature_names", feature_names)
    active_names = (
        concat(prefixes[index], column)
        for index, column in enumerate(CATEGORICAL_FEATURES)
    )
    return encoder.encode(
        records.select(RECORD_ID, *CATEGORICAL_FEATURES), RECORD_ID
    ).select(
        RECORD_ID,
        lit(encoder.width).alias("width"),
        "hot_positions",
        array(*active_names).alias("hot_names"),
    )


def scale_numeric_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the clean records and apply standard and min-max scalers fitted on the training set.

    Writes ``standardised`` and ``min_max`` with labels, partitioned by split, and statistics for
    checking the result in ``scaling.json``.
    """
    records = materialize_with_split(
        clean_records(spark, data_dir).drop(*CATEGORICAL_FEATURES), RECORD_ID
    )
    moments = column_moments(training_rows(records), NUMERIC_FEATURES)
    standard_scaler = Scaler.standard(moments)
    min_max_scaler = Scaler.min_max(moments)
    outputs = OutputStore(spark, output_dir)

    def write_scaled(name: str, scaler: Scaler) -> None:
        outputs.table(
            name, records.select(RECORD_ID, SPLIT, *scaler.scaled(), TARGET), [SPLIT]
        )

    scaled = records.select(
        RECORD_ID,
        SPLIT,
        *standard_scaler.scaled("_z"),
        *min_max_scaler.scaled("_mm"),
        TARGET,
    )
    run_concurrently(
        spark,
        lambda: write_scaled("standardised", standard_scaler),
        lambda: write_scaled("min_max", min_max_scaler),
        lambda: outputs.report(
            "scaling", _compute_scaling_stats(training_rows(scaled))
        ),
    )
    return scaled


def prepare_model_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all raw records to standardised and min-max feature arrays with the same columns.

    Missing values are imputed with the overall median; category levels and scalers are fitted on
    the training set only. Writes ``filled_records``, their unscaled ``splits``, the ``matrices``
    and their ``feature_names``.
    """
    records = tidy_records(spark, data_dir).select(RECORD_ID, *VALUE_COLUMNS)
    medians, split_df = run_concurrently(
        spark,
        lambda: exact_medians(records, NUMERIC_COLUMNS),
        lambda: with_split(records, RECORD_ID),
    )
    outputs = OutputStore(spark, output_dir)
    _, split_df = run_concurrently(
        spark,
        lambda: outputs.table("filled_records", fill_nulls(records, medians)),
        lambda: outputs.table("splits", fill_nulls(split_df, medians), [SPLIT]),
    )
    moments = column_moments(training_rows(split_df), NUMERIC_FEATURES)
    levels = [
        c.without_first_level()
        for c in fit_categories(training_rows(split_df), CATEGORICAL_FEATURES)
    ]
    train_count = training_rows(split_df).count()
    standard_space = FeatureSpace.of(
        Scaler.standard(moments), levels, train_count, standardise_indicators=True
    )
    min_max_space = FeatureSpace.of(Scaler.min_max(moments), levels, train_count)
    _publish_feature_names(spark, outputs, standard_space.names)
    matrices = balanced(split_df, RECORD_ID, train_count).select(
        RECORD_ID,
        SPLIT,
        TARGET,
        standard_space.dense().alias("standard"),
        min_max_space.dense().alias("minmax"),
    )
    return outputs.table("matrices", matrices, [SPLIT])


def _publish_feature_names(
    spark: SparkSession, outputs: OutputStore, names: list[str]
) -> None:
    table = create_local_dataframe(
        spark, enumerate(names), "position int, feature string"
    )
    outputs.small_csv("feature_names", table)


def _compute_scaling_stats(scaled: DataFrame) -> dict[str, dict[str, float | None]]:
    columns = [name + suffix for name in NUMERIC_FEATURES for suffix in ("_z", "_mm")]
    moments = column_moments(scaled, columns)
    return {
        name: {
            "standardised_mean": moments[f"{name}_z"].mean,
            "standardised_deviation": moments[f"{name}_z"].deviation,
            "min_max_minimum": moments[f"{name}_mm"].low,
            "min_max_maximum": moments[f"{name}_mm"].high,
        }
        for name in NUMERIC_FEATURES
    }
