"""Test each detector against an independent exact fit, and the consensus against the detectors."""

import math

import numpy as np

from sheafline.plans.anomalies import audit, consensus, detectors, screens
from sheafline.plans.records import raw_records
from sheafline.sources.saved_models import load_model
from tests import brute_force
from tests.support import to_sorted_pandas, read_csv, read_report, view, write_table


def load_scaled_points(data_dir: str) -> np.ndarray:
    features = view(data_dir, "tidy")[list(detectors.DIAGNOSTIC_COLUMNS)]
    imputed = features.fillna(features.median())
    return (
        (imputed - imputed.median()) / (imputed.quantile(0.75) - imputed.quantile(0.25))
    ).to_numpy()


def flag_top_scores(scores: np.ndarray) -> np.ndarray:
    return scores > np.quantile(scores, 0.975)


def average_path_length(size: int) -> float:
    return (
        max(0, size - 1)
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772) - 2 * (size - 1) / size
    )


def path_lengths(
    points: np.ndarray, sample: np.ndarray, random, depth: int = 0
) -> np.ndarray:
    if depth == 8 or not np.ptp(sample, axis=0).any():
        return np.full(len(points), depth + average_path_length(len(sample)))
    axis = random.choice(np.flatnonzero(np.ptp(sample, axis=0)))
    threshold = random.uniform(sample[:, axis].min(), sample[:, axis].max())
    lengths = np.empty(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, axis], threshold)
        lengths[mask] = path_lengths(
            points[mask], sample[compare(sample[:, axis], threshold)], random, depth + 1
        )
    return lengths


def mahalanobis(points: np.ndarray, training_points: np.ndarray) -> np.ndarray:
    centred = points - training_points.mean(axis=0)
    return (
        centred @ np.linalg.inv(np.cov(training_points.T, bias=True)) * centred
    ).sum(axis=1)


def exact_one_class_density(points: np.ndarray) -> np.ndarray:
    """Solve the full one-class SVM dual with SMO, updating the maximal violating pair each step."""

    def kernel_row(i: int) -> np.ndarray:
        return np.exp(-((points - points[i]) ** 2).sum(axis=1) / kernel_width)

    kernel_width = 7 * points.var()
    total_weight = 0.025 * len(points)
    weights = np.clip(total_weight - np.arange(len(points)), 0, 1)
    density = sum(weights[i] * kernel_row(i) for i in np.flatnonzero(weights))
    while True:
        low = np.where(weights < 1, density, np.inf).argmin()
        high = (density * (weights > 0)).argmax()
        if density[high] - density[low] < 1e-4:
            return density
        kernel_diff = kernel_row(low) - kernel_row(high)
        step_size = min(
            (density[high] - density[low]) / (2 * kernel_diff[low]),
            1 - weights[low],
            weights[high],
        )
        weights[[low, high]] += step_size, -step_size
        density += step_size * kernel_diff


def test_isolation_forest_approximates_reference_and_reloads(
    spark, small_tables, tmp_path
):
    result = to_sorted_pandas(
        detectors.isolation_forest_scores(spark, small_tables, str(tmp_path)),
        "record_id",
    )
    points = load_scaled_points(small_tables)
    rng = np.random.default_rng(17)
    lengths = [
        path_lengths(points, rng.choice(points, 256, replace=False), rng)
        for _ in range(150)
    ]
    assert (
        np.abs(
            result["score"]
            - 2 ** (-np.mean(lengths, axis=0) / average_path_length(256))
        ).mean()
        < 0.015
    )
    assert (result["is_outlier"] == flag_top_scores(result["score"])).all()
    model = load_model(
        spark, detectors.IsolationScreen, str(tmp_path / "isolation_screen")
    )
    rescored = to_sorted_pandas(
        model.screen(raw_records(spark, small_tables)), "record_id"
    )
    assert rescored[list(result)].equals(result)


def test_score_histograms_bin_inliers_and_outliers_separately(
    spark, tiny_tables, tmp_path
):
    scores = detectors.isolation_forest_scores(
        spark, tiny_tables, str(tmp_path)
    ).toPandas()
    result = to_sorted_pandas(
        detectors.isolation_score_histograms(spark, tiny_tables, str(tmp_path)),
        "bin_no",
    )
    for is_outlier, group_scores in scores.groupby("is_outlier")["score"]:
        counts = result["record_count"][result["is_outlier"] == is_outlier]
        assert counts.tolist() == np.histogram(group_scores, 45)[0].tolist()


def test_local_outlier_factors(spark, tiny_tables):
    result = to_sorted_pandas(
        detectors.local_outlier_factors(spark, tiny_tables), "record_id"
    )
    expected = brute_force.outlier_factors(load_scaled_points(tiny_tables), 25)
    np.testing.assert_allclose(result["outlier_factor"], expected)
    assert (result["is_outlier"] == flag_top_scores(expected)).all()


def test_robust_distances_match_reference_mcd_concentration_steps(spark, small_tables):
    points = load_scaled_points(small_tables)
    sq_distances = mahalanobis(points, points)
    for _ in range(60):
        sq_distances = mahalanobis(
            points, points[np.argsort(sq_distances)[: int(0.85 * len(points))]]
        )
    expected = mahalanobis(
        points, points[sq_distances * 6.3458 / np.median(sq_distances) < 16.0128]
    )
    result = to_sorted_pandas(
        detectors.robust_distance_outliers(spark, small_tables), "record_id"
    )
    np.testing.assert_allclose(result["squared_distance"], expected, rtol=0.05)
    assert flag_top_scores(expected)[result["is_outlier"]].mean() > 0.97


def test_one_class_flags_approximate_exact_svm(spark, small_tables):
    result = to_sorted_pandas(
        detectors.one_class_outliers(spark, small_tables), "record_id"
    )
    assert (result["is_outlier"] == flag_top_scores(result["score"])).all()
    assert (
        flag_top_scores(-exact_one_class_density(load_scaled_points(small_tables)))[
            result["is_outlier"]
        ].mean()
        > 0.85
    )


def test_consensus_combines_all_four_detectors(spark, tiny_tables, tmp_path):
    result = to_sorted_pandas(
        consensus.anomaly_consensus(spark, tiny_tables, str(tmp_path)), "record_id"
    )
    jobs = {
        "iforest_flag": detectors.isolation_forest_scores,
        "lof_flag": detectors.local_outlier_factors,
        "elliptic_flag": detectors.robust_distance_outliers,
        "ocsvm_flag": detectors.one_class_outliers,
    }
    for flag, job in jobs.items():
        assert (
            result[flag]
            == to_sorted_pandas(job(spark, tiny_tables), "record_id")["is_outlier"]
        ).all()
    assert (result["votes"] == result[list(jobs)].sum(axis=1)).all()
    assert (result["is_confirmed"] == (result["votes"] >= 2)).all()
    causes = dict(
        row[:2] for row in screens.root_cause_screen(spark, tiny_tables).collect()
    )
    for row in result.itertuples():
        assert row.root_cause == (
            causes.get(row.record_id, consensus.UNEXPLAINED)
            if row.is_confirmed
            else None
        )
    exported = read_csv(tmp_path / "confirmed")
    assert (
        len(exported) == result["is_confirmed"].sum()
        and exported["votes"].is_monotonic_decreasing
    )
    assert len(read_report(tmp_path / "summary.json")["examples"]) == 10

    summary = consensus.anomaly_summary(spark, tiny_tables, str(tmp_path)).first()
    assert list(summary[:9]) == [
        len(result),
        *result[list(jobs)].sum(),
        *np.bincount(result["votes"].clip(0, 3)),
    ]
    means = (
        view(tiny_tables, "tidy")[list(screens.PROFILED_COLUMNS)]
        .groupby(result["is_confirmed"])
        .mean()
    )
    np.testing.assert_allclose([summary.normal_means, summary.confirmed_means], means)
    assert (
        list(read_report(tmp_path / "summary.json")["means"]["deviation_pct"].values())
        == summary.deviation_pct
    )


def test_audit_views_match_consensus(spark, tiny_tables, tmp_path):
    votes = to_sorted_pandas(
        consensus.anomaly_consensus(spark, tiny_tables), "record_id"
    )
    flagged = to_sorted_pandas(
        audit.flagged_records(spark, tiny_tables, str(tmp_path)), "place"
    )
    confirmed = votes[votes["is_confirmed"]].sort_values(
        "votes", ascending=False, kind="stable"
    )
    confirmed = confirmed.merge(
        to_sorted_pandas(raw_records(spark, tiny_tables), "record_id")
    )
    cols = ["record_id", "votes", "category", "root_cause", "crop", "season", "state"]
    assert flagged[cols].equals(confirmed[cols]) and set(flagged["total_flagged"]) == {
        len(flagged)
    }
    assert read_csv(tmp_path / "flagged")["place"].tolist() == list(
        range(1, len(flagged) + 1)
    )
    assert dict(zip(votes["votes"].clip(0, 3), votes["category"])) == {
        0: "Normal Farm Record",
        1: "Low-Confidence Outlier",
        2: "Moderate Anomaly",
        3: "High-Confidence Anomaly",
    }

    flags = votes[[*consensus.FLAGS.values(), "is_confirmed"]].to_numpy(int)
    rates = audit.detector_rates(spark, tiny_tables).toPandas()
    assert rates["detector"].tolist() == [
        "iforest",
        "lof",
        "elliptic",
        "ocsvm",
        "consensus",
    ]
    np.testing.assert_allclose(rates["flagged_pct"], 100 * flags.mean(axis=0))
    np.testing.assert_array_equal(
        np.stack(rates["shared_counts"]), flags.T @ flags[:, :4]
    )
    assert audit.detector_rates(
        spark, write_table(tmp_path, "crop_records", [])
    ).isEmpty()

    projected = to_sorted_pandas(audit.anomaly_map(spark, tiny_tables), "record_id")
    assert projected["category"].equals(votes["category"])
    expected = brute_force.project_pca_2d(load_scaled_points(tiny_tables))
    np.testing.assert_allclose(projected.filter(like="pc"), expected, atol=1e-8)
