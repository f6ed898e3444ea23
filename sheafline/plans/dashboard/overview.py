"""Summary metrics, charts and filter options for the dashboard overview."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from sheafline.columns import CATEGORICAL_FEATURES, TARGET, VALUE_COLUMNS
from sheafline.operators.bounded import as_dicts, create_local_dataframe
from sheafline.operators.cleaning import missing_count
from sheafline.operators.distributions import CONSTANT_RANGE_MARGIN, bin_number
from sheafline.operators.groups import means_by_label
from sheafline.operators.quantiles import order_statistics, ranks_around
from sheafline.plans.records import clean_records, tidy_records
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize

TOP_CROPS = 10
TOP_STATES = 8
YIELD_BINS = 12

# Yields above this quantile are excluded so that outliers do not flatten the histogram.
YIELD_TRIM_QUANTILE = 0.98

_SUMMARY_SCHEMA = (
    "total_records bigint, missing_values bigint, cleaned_records bigint, avg_yield double, "
    "avg_rainfall double, total_area double, total_crops bigint, total_states bigint, "
    "seasons array<string>, season_counts array<bigint>, top_crops array<string>, "
    "top_states array<string>, hist_low double, hist_high double, yield_counts array<bigint>"
)


def records_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crops, states and seasons of the clean records, with summary metrics and ranges."""
    distinct_exprs = {
        f"{name}s": f"sort_array(collect_set({name}))"
        for name in ("crop", "state", "season")
    }
    return clean_records(spark, data_dir).selectExpr(
        "count(*) AS total_records",
        *(f"{expr} AS {alias}" for alias, expr in distinct_exprs.items()),
        *(f"size({expr}) AS {alias}_count" for alias, expr in distinct_exprs.items()),
        "avg(crop_yield) AS avg_yield",
        "avg(annual_rainfall) AS avg_rainfall",
        "sum(area) AS total_area",
        "min(area) AS min_area",
        "max(area) AS max_area",
        "min(annual_rainfall) AS min_rainfall",
        "max(annual_rainfall) AS max_rainfall",
    )


def dashboard_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise all records: key metrics, yield histogram, season counts, top crops and states.

    Writes the metrics and the labelled chart series to ``dashboard.json``.
    """
    records = tidy_records(spark, data_dir)
    metrics, (distinct_counts, charts), (low, high, histogram) = run_concurrently(
        spark,
        lambda: _summary_metrics(records),
        lambda: _category_charts(records),
        lambda: _trimmed_histogram(records),
    )
    metrics |= {
        "total_crops": distinct_counts.get("crop", 0),
        "total_states": distinct_counts.get("state", 0),
    }
    OutputStore(spark, output_dir).report(
        "dashboard",
        {"key_figures": metrics, "charts": {"yield_histogram": histogram, **charts}},
    )
    top_labels = charts["top_crops"]["labels"], charts["top_states"]["labels"]
    row = (
        *metrics.values(),
        *charts["seasons"].values(),
        *top_labels,
        low,
        high,
        histogram["values"],
    )
    return create_local_dataframe(spark, [row], _SUMMARY_SCHEMA)


def _summary_metrics(records: DataFrame) -> dict:
    metrics = records.withColumn(
        "gaps", missing_count(records, VALUE_COLUMNS)
    ).selectExpr(
        "count(*) AS total_records",
        "zeroifnull(sum(gaps)) AS missing_values",
        "count_if(gaps = 0) AS cleaned_records",
        "avg(crop_yield) AS avg_yield",
        "avg(annual_rainfall) AS avg_rainfall",
        "sum(area) AS total_area",
    )
    return metrics.first().asDict()


def _category_charts(records: DataFrame) -> tuple[dict[str, int], dict[str, dict]]:
    """Return the distinct count of each categorical column, and the three ranking charts."""
    label_stats = materialize(means_by_label(records, CATEGORICAL_FEATURES, TARGET))

    def rank_labels(dimension: str, metric: str) -> DataFrame:
        dimension_stats = label_stats.filter(col("dimension") == dimension).select(
            "label", col(metric).alias("value")
        )
        return dimension_stats.dropna().orderBy(desc("value"), "label")

    def build_chart(bars: DataFrame) -> dict[str, list]:
        rows = as_dicts(bars)
        return {
            "labels": [row["label"] for row in rows],
            "values": [row["value"] for row in rows],
        }

    return dict(label_stats.groupBy("dimension").count().collect()), {
        "seasons": build_chart(rank_labels("season", "record_count")),
        "top_crops": build_chart(rank_labels("crop", "mean").limit(TOP_CROPS)),
        "top_states": build_chart(rank_labels("state", "mean").limit(TOP_STATES)),
    }


def _trimmed_histogram(
    records: DataFrame,
) -> tuple[float | None, float | None, dict[str, list]]:
    """Return the minimum, maximum and histogram of the yields after trimming the upper tail."""
    stats = order_statistics(
        records, [TARGET], lambda _, n: ranks_around(n, [0, YIELD_TRIM_QUANTILE])
    )
    yield_stats = stats[TARGET]
    if not yield_stats.count:
        return None, None, {"labels": [], "values": [0] * YIELD_BINS}
    low = yield_stats.at_rank[0]
    high = max(
        value
        for value in yield_stats.at_rank.values()
        if value <= yield_stats.quantile(YIELD_TRIM_QUANTILE)
    )
    trimmed = records.filter(col(TARGET) <= high)
    margin = 0.0
    if low < high:
        bin_no = bin_number(col(TARGET), low, high, YIELD_BINS)
        counts = dict(trimmed.groupBy(bin_no).count().collect())
    else:
        counts, margin = {YIELD_BINS // 2: trimmed.count()}, CONSTANT_RANGE_MARGIN
    edges = np.linspace(low - margin, high + margin, YIELD_BINS + 1)
    labels = [f"{start:.1f}-{end:.1f}" for start, end in zip(edges, edges[1:])]
    return (
        low,
        high,
        {"labels": labels, "values": [counts.get(n, 0) for n in range(YIELD_BINS)]},
    )
