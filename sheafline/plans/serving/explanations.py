"""Shapley explanations of yield predictions and rule-based coaching tips."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    element_at,
    explode,
    getbit,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from sheafline.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sheafline.functions.coaching import RULE_SETS
from sheafline.functions.constants import constant_array
from sheafline.operators.ordering import ordered_list
from sheafline.operators.quantiles import exact_medians
from sheafline.operators.sampling import training_rows
from sheafline.plans.records import split_records
from sheafline.plans.serving.scenarios import farm_requests
from sheafline.plans.serving.what_if import score_requests
from sheafline.plans.training.trees import load_or_fit_serving_forest
from sheafline.plans.training.validation import FEATURES
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize


def coaching_tips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Grade every 'predict' request under each rule set, with tips that include its values."""
    predictions = score_requests(
        farm_requests(spark, data_dir, "predict"),
        load_or_fit_serving_forest(spark, data_dir, store_dir),
    )
    rule_set_results = []
    for name, rules in RULE_SETS.items():
        fields = [lit(name).alias("rule_set")]
        for topic, rule in rules.items():
            fields += [
                rule.value().alias(rule.figure),
                rule.grade().alias(f"{topic}_grade"),
            ]
        tips = array_compact(array(*(rule.tip()["advice"] for rule in rules.values())))
        rule_set_results.append(struct(*fields, tips.alias("tips")))
    return predictions.select("request_id", inline(array(*rule_set_results)))


def explain_yield_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Attribute each 'advisory' prediction's difference from the baseline to its eight features.

    Contributions are exact Shapley values over all 256 feature coalitions, with absent features
    set to their baseline values. Writes each feature's mean absolute contribution to
    ``contributions.json``, in descending order.
    """
    forest, baseline = run_concurrently(
        spark,
        lambda: load_or_fit_serving_forest(spark, data_dir, store_dir),
        lambda: _baseline_features(training_rows(split_records(spark, data_dir))),
    )
    matches = ((col(name) == baseline[name]).cast("int") for name in FEATURES)
    baseline_mask = sum(match * 2**bit for bit, match in enumerate(matches)).alias(
        "typical"
    )
    coalition_mask = explode(sequence(lit(0), lit(2 ** len(FEATURES) - 1))).alias(
        "blend"
    )
    requests = farm_requests(spark, data_dir, "advisory")
    coalitions = requests.select(
        "request_id", *FEATURES, baseline_mask, coalition_mask
    ).withColumns(
        {
            name: when(getbit("blend", lit(bit)) == 1, col(name)).otherwise(
                baseline[name]
            )
            for bit, name in enumerate(FEATURES)
        }
    )
    predictions = forest.transform(coalitions, "worth", drop=FEATURES)
    # A request's coalitions may span many partitions, so map-side aggregation saves nothing.
    predictions = predictions.repartition("request_id").groupBy("request_id", "typical")
    contributions = (
        struct(
            lit(name).alias("feature"),
            (getbit("typical", lit(bit)) == 1).alias("is_typical"),
            _shapley_value(col("worths"), bit).alias("contribution"),
        )
        for bit, name in enumerate(FEATURES)
    )
    explanations = predictions.agg(
        ordered_list("worth", "blend").alias("worths")
    ).select(
        "request_id",
        inline(array(*contributions)),
        element_at("worths", 1).alias("base_yield"),
        element_at("worths", -1).alias("predicted_yield"),
    )
    explanations = materialize(explanations)
    importances = (
        explanations.groupBy("feature").agg(avg(F.abs("contribution"))).collect()
    )
    ranked = dict(sorted(importances, key=lambda row: (-row[1], row[0])))
    OutputStore(spark, output_dir).report(
        "contributions", {"mean_absolute_contribution": ranked}
    )
    return explanations


def _baseline_features(records: DataFrame) -> dict[str, object]:
    """Return numeric medians and categorical modes, breaking ties by the smallest value."""
    grouped = records.unpivot(
        [], list(CATEGORICAL_FEATURES), "column", "level"
    ).groupBy("column", "level")
    mode_expr = F.min(struct(-col("count"), "level"))["level"]
    modes, medians = run_concurrently(
        records.sparkSession,
        grouped.count().groupBy("column").agg(mode_expr).collect,
        lambda: exact_medians(records, NUMERIC_FEATURES),
    )
    return dict(modes) | medians


def _shapley_value(coalition_values: Column, bit: int) -> Column:
    """Sum a feature's weighted marginal contributions to all coalitions that exclude it."""
    feature_count = len(FEATURES)
    terms = constant_array(
        (
            {
                "blend": mask,
                "weight": 1
                / (feature_count * math.comb(feature_count - 1, mask.bit_count())),
            }
            for mask in range(2**feature_count)
            if not mask >> bit & 1
        ),
        "struct<blend: int, weight: double>",
    )

    def add_term(acc: Column, term: Column) -> Column:
        return acc + term["weight"] * (
            coalition_values[term["blend"] + 2**bit] - coalition_values[term["blend"]]
        )

    return aggregate(terms, lit(0.0), add_term)
