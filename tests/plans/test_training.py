"""Test the training jobs against NumPy reference solutions and the per-crop baseline."""

import numpy as np
import pytest

from sheafline.columns import FARM_INPUTS, MEASURES, NUMERIC_FEATURES
from sheafline.models.linear import LinearModel
from sheafline.models.trees.forest import Forest
from sheafline.plans.records import clean_records
from sheafline.plans.training import comparison, experiment, high_yield, linear, trees
from sheafline.sources.saved_models import load_model
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    make_crop_record,
    is_training,
    read_csv,
    read_report,
    view,
    write_table,
)


@pytest.fixture(scope="module")
def records(small_tables):
    return view(small_tables, "clean_split")


@pytest.fixture(scope="module")
def train(records):
    return records["split_name"] == "train"


@pytest.fixture(scope="module")
def baseline_mae(records, train):
    predictions = records["crop"].map(
        records[train].groupby("crop")["crop_yield"].mean()
    )
    return (records["crop_yield"] - predictions)[~train].abs().mean()


@pytest.fixture(scope="module")
def baseline_accuracy(records, train):
    predictions = (
        records["crop"].map(records[train].groupby("crop")["label"].mean()) > 0.5
    )
    return (records["label"] == predictions)[~train].mean()


def one_hot_features(records, train) -> np.ndarray:
    features = brute_force.one_hot_encode(records, train, drop_first=False)
    features[list(NUMERIC_FEATURES)] = brute_force.impute_and_standardise(
        features[list(NUMERIC_FEATURES)], train
    )
    return features.to_numpy()


def predict_ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, x_test: np.ndarray
) -> np.ndarray:
    augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.pad(y - y.mean(), (0, x.shape[1])), rcond=1e-10
    )[0]
    return (x_test - x.mean(axis=0)) @ weights + y.mean()


def compute_saved_model_mae(spark, data_dir, model_class, path, train) -> float:
    predictions_df = load_model(spark, model_class, str(path)).transform(
        clean_records(spark, data_dir), "guess"
    )
    predictions = to_sorted_pandas(predictions_df, "record_id")
    return (predictions["guess"] - predictions["crop_yield"])[~train].abs().mean()


def test_multilinear_fit_matches_least_squares(spark, small_tables):
    records = view(small_tables, "tidy").dropna(subset=list(MEASURES))
    train = is_training(records)
    y = records["crop_yield"]
    x = np.column_stack([np.ones(len(records)), records[list(FARM_INPUTS)]])
    weights = np.linalg.lstsq(x[train], y[train], rcond=1e-15)[0]
    errors = (y - x @ weights)[~train]
    mse = (errors**2).mean()
    metrics = mse, mse**0.5, errors.abs().mean(), 1 - mse / y[~train].var(ddof=0)
    expected = (
        train.sum(),
        len(errors),
        *weights,
        *metrics,
        weights @ [1, 1000, 1250, 85000, 120],
    )
    assert tuple(
        linear.fit_multilinear_yield(spark, small_tables).first()
    ) == pytest.approx(expected)


def test_linear_comparison_matches_numpy_and_saves_model(
    spark, small_tables, records, train, tmp_path
):
    actual = to_sorted_pandas(
        linear.compare_linear_models(spark, small_tables, str(tmp_path)), "model"
    )
    x = one_hot_features(records, train)
    y = records["crop_yield"].to_numpy()
    for row in actual.fillna({"alpha": 0}).itertuples():
        errors = y[~train] - predict_ridge(x[train], y[train], row.alpha, x[~train])
        assert (row.mae, row.rmse) == pytest.approx(
            (np.abs(errors).mean(), (errors**2).mean() ** 0.5)
        )
    reloaded_mae = compute_saved_model_mae(
        spark, small_tables, LinearModel, tmp_path / "ridge_model", train
    )
    assert reloaded_mae == pytest.approx(actual["mae"][1])
    assert read_csv(tmp_path / "comparison")["model"].tolist() == ["ols", "ridge"]


def test_penalty_path_matches_leave_one_out_refits(spark, tmp_path):
    rng = np.random.default_rng(15)
    rows = [
        make_crop_record(
            n,
            crop=f"crop {n * n % 11 if n else 'once'}",
            area=n**1.5,
            crop_yield=n % 5 + rng.random(),
        )
        for n in range(60)
    ]
    data_dir = write_table(
        tmp_path, "crop_records", [*rows, make_crop_record(60, area=None)]
    )
    records = view(data_dir, "clean")
    train = is_training(records)
    x = one_hot_features(records, train)[train]
    y = records["crop_yield"][train].to_numpy()
    actual = to_sorted_pandas(linear.ridge_penalty_path(spark, data_dir), "alpha_no")
    holdout_masks = np.eye(len(y), dtype=bool)
    expected = [
        np.mean(
            [
                (y[mask] - predict_ridge(x[~mask], y[~mask], alpha, x[mask])) ** 2
                for mask in holdout_masks
            ]
        )
        for alpha in np.logspace(-2, 3, 20)
    ]
    np.testing.assert_allclose(actual["loo_mse"], expected)
    assert np.flatnonzero(actual["is_best"]).tolist() == [np.argmin(expected)]


def test_lasso_satisfies_kkt_conditions(spark, small_tables, records, train):
    features = brute_force.one_hot_encode(records, train, drop_first=True)
    actual = (
        linear.lasso_coefficients(spark, small_tables)
        .toPandas()
        .set_index("feature")
        .loc[list(features)]
    )
    x = brute_force.impute_and_standardise(features, train)[train]
    y = records["crop_yield"][train]
    neg_gradient = x.T @ (y - y.mean() - x @ actual["coefficient"]) / len(y)
    selected = actual["is_selected"].to_numpy()
    np.testing.assert_allclose(
        neg_gradient[selected],
        0.1 * np.sign(actual["coefficient"][selected]),
        atol=1e-5,
    )
    assert np.abs(neg_gradient[~selected]).max() <= 0.1 + 1e-5
    np.testing.assert_allclose(actual["intercept"], y.mean())


def test_tree_beats_baseline_at_every_depth(
    spark, small_tables, train, baseline_mae, tmp_path
):
    actual = to_sorted_pandas(
        trees.tree_depth_sweep(spark, small_tables, str(tmp_path)), "max_depth"
    )
    assert (
        actual["max_depth"].tolist() == [5, 10, 15, 20]
        and (actual["mae"] < baseline_mae).all()
    )
    assert np.flatnonzero(actual["is_best"]).tolist() == [actual["r2"].argmax()]
    reloaded_mae = compute_saved_model_mae(
        spark, small_tables, Forest, tmp_path / "best_tree", train
    )
    assert reloaded_mae == pytest.approx(actual["mae"][actual["r2"].argmax()])


def test_forest_beats_baseline_and_matches_saved_model(
    spark, small_tables, records, train, baseline_mae, tmp_path
):
    output_dir = str(tmp_path)
    actual = to_sorted_pandas(
        trees.train_yield_forest(spark, small_tables, output_dir, output_dir),
        "record_id",
    )
    mae = (actual["predicted_yield"] - actual["crop_yield"]).abs().mean()
    assert (
        actual["record_id"].tolist() == records["record_id"][~train].tolist()
        and mae < baseline_mae
    )
    assert (
        actual["predicted_yield"]
        .between(*records["crop_yield"][train].agg(["min", "max"]))
        .all()
    )
    assert read_report(tmp_path / "scores.json")["mae"] == pytest.approx(mae)
    assert compute_saved_model_mae(
        spark, small_tables, Forest, tmp_path / "yield_forest", train
    ) == pytest.approx(mae)

    importances = to_sorted_pandas(
        trees.forest_feature_importances(spark, small_tables, output_dir), "place"
    )
    assert set(importances["feature"]) == set(
        brute_force.one_hot_encode(records, train, drop_first=False)
    )
    assert (
        importances["feature"][0]
        == "crop_" + records.groupby("crop")["crop_yield"].mean().idxmax()
    )
    assert importances["importance"].is_monotonic_decreasing and importances[
        "importance"
    ].sum() == pytest.approx(1)
    assert (
        read_csv(tmp_path / "importances")["feature"].tolist()
        == importances["feature"].tolist()
    )


def test_comparison_writes_all_outputs_and_overwrites_on_rerun(
    spark, small_tables, tiny_tables, records, baseline_mae, tmp_path
):
    comparison.train_and_compare_regressors(
        spark, tiny_tables, str(tmp_path), str(tmp_path)
    )
    result_df = comparison.train_and_compare_regressors(
        spark, small_tables, str(tmp_path), str(tmp_path)
    )
    actual = result_df.toPandas().set_index("model")
    assert (actual["mae"][["tree", "forest"]] < baseline_mae).all()
    assert actual.index[actual["is_champion"]].tolist() == ["forest"]
    linear_scores = to_sorted_pandas(
        linear.compare_linear_models(spark, small_tables), "model"
    )
    np.testing.assert_allclose(actual["r2"][["ols", "ridge"]], linear_scores["r2"])
    assert sum(read_report(tmp_path / "summary.json")["rows"].values()) == len(records)
    assert (read_csv(tmp_path / "comparison")["training_seconds"] > 0).tolist() == [
        True
    ] * 4
    for table in ("clean_records", "splits"):
        assert spark.read.parquet(str(tmp_path / table)).count() == len(records)


def test_logistic_probabilities_match_newtons_method(spark, small_tables, tmp_path):
    records = view(small_tables, "tidy").dropna(subset="crop_yield")
    train = is_training(records)
    y = (records["crop_yield"] >= records["crop_yield"].median()).to_numpy()
    x = np.column_stack(
        [
            brute_force.impute_and_standardise(records[list(NUMERIC_FEATURES)], train),
            np.ones(len(y)),
        ]
    )
    weights = np.zeros(6)
    penalty = np.diag([1, 1, 1, 1, 1, 0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (train.to_numpy() * p * (1 - p))) @ x + penalty
        weights -= np.linalg.solve(
            hessian, x[train].T @ (p - y)[train] + penalty @ weights
        )
    actual = to_sorted_pandas(
        high_yield.classify_high_yield(spark, small_tables, str(tmp_path)), "record_id"
    )
    np.testing.assert_allclose(actual["probability"], p[~train], atol=1e-5)
    assert actual["label"].tolist() == y[~train].tolist()
    report = read_report(tmp_path / "validation.json")
    assert report["accuracy"] == pytest.approx(
        (actual["label"] == actual["predicted"]).mean()
    )
    assert (
        report["training_high_share"] == pytest.approx(y[train].mean())
        and len(report["classes"]) == 4
    )


def test_knn_votes_match_brute_force(spark, tiny_tables):
    records = view(tiny_tables, "clean_split")
    train = records["split_name"] == "train"
    x = brute_force.impute_and_standardise(
        brute_force.one_hot_encode(records, train, drop_first=True), train
    )
    neighbour_indices = np.argsort(
        brute_force.distances(x[~train], x[train]).round(9), axis=1, kind="stable"
    )[:, :5]
    votes = records["label"][train].to_numpy()[neighbour_indices].sum(axis=1)
    actual = to_sorted_pandas(
        high_yield.knn_high_yield(spark, tiny_tables), "record_id"
    )
    assert actual["high_votes"].tolist() == votes.tolist()
    assert actual["predicted"].tolist() == (votes >= 3).tolist()


@pytest.mark.parametrize(
    ("job", "evidence"),
    [
        (high_yield.kernel_svm_high_yield, "margin"),
        (high_yield.neural_net_high_yield, "probability"),
    ],
)
def test_nonlinear_classifiers_beat_baseline(
    spark, small_tables, records, baseline_accuracy, job, evidence
):
    actual = to_sorted_pandas(job(spark, small_tables), "record_id").merge(
        records, on=["record_id", "label"]
    )
    assert len(actual) == (records["split_name"] == "test").sum()
    assert (actual["label"] == actual["predicted"]).mean() > baseline_accuracy
    assert (
        actual.groupby(["crop", "season", "state", *NUMERIC_FEATURES])[evidence]
        .nunique()
        .max()
        == 1
    )


def test_feature_scaling_improves_scale_sensitive_models(spark, tiny_tables, tmp_path):
    actual = experiment.scaling_experiment(spark, tiny_tables, str(tmp_path)).toPandas()
    scores = actual.pivot(index="model", columns="is_scaled", values="score")
    assert (
        scores.shape == (7, 2)
        and scores.notna().all(axis=None)
        and (actual["training_seconds"] > 0).all()
    )
    assert (scores[True] > scores[False])[
        ["nearest neighbours", "kernel svm", "neural net"]
    ].all()
    assert scores[False]["ridge"] == pytest.approx(scores[True]["ridge"], abs=0.1)
    assert len(read_csv(tmp_path / "scores")) == 14
