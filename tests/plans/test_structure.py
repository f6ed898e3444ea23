"""Tests for PCA, clustering and nearest neighbours on crop records, against NumPy references."""

import itertools

import numpy as np
import pytest

from sheafline.columns import MEASURES, NUMERIC_FEATURES
from sheafline.models.kmeans import CentreModel
from sheafline.models.pca import PrincipalComponents
from sheafline.plans.records import clean_records, tidy_records
from sheafline.plans.structure import (
    components,
    hierarchies,
    personas,
    segments,
    similarity,
)
from sheafline.sources.saved_models import load_model
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    make_crop_record,
    read_csv,
    read_report,
    view,
    write_table,
)


def load_standardised_points(
    data_dir: str, view_name: str, columns: tuple[str, ...]
) -> np.ndarray:
    return brute_force.impute_and_standardise(view(data_dir, view_name)[list(columns)])


def compute_principal_axes(points: np.ndarray) -> np.ndarray:
    axes = np.linalg.svd(points, full_matrices=False)[2]
    return axes * np.sign([axis[np.abs(axis).argmax()] for axis in axes])[:, None]


def test_pca_components_scores_and_reconstruction(spark, small_tables, tmp_path):
    points = load_standardised_points(small_tables, "tidy", MEASURES)
    axes = compute_principal_axes(points)
    scores = points @ axes.T
    actual = to_sorted_pandas(
        components.principal_components(spark, small_tables, str(tmp_path)), "component"
    )
    np.testing.assert_allclose(actual["eigenvalue"], scores.var(axis=0, ddof=1))
    np.testing.assert_allclose(
        np.stack(actual["loadings"]),
        axes * scores.std(axis=0, ddof=1)[:, None],
        atol=1e-9,
    )
    assert actual["driver"].tolist() == [
        MEASURES[np.abs(axis).argmax()] for axis in axes
    ]
    assert actual["needed_90"][0] == 1 + (actual["cumulative_ratio"] < 0.9).sum()

    squared_errors = [(points - scores[:, :k] @ axes[:k]) ** 2 for k in range(1, 6)]
    projected = to_sorted_pandas(
        components.pca_scores(spark, small_tables), "record_id"
    ).iloc[:, 1:]
    np.testing.assert_allclose(
        projected,
        np.column_stack([scores[:, :2], squared_errors[1].mean(axis=1)]),
        atol=1e-8,
    )
    mse = to_sorted_pandas(
        components.pca_reconstruction_error(spark, small_tables), "components"
    ).mse
    np.testing.assert_allclose(
        mse, [errors.mean() for errors in squared_errors], atol=1e-12
    )

    reloaded_pc1 = (
        load_model(spark, PrincipalComponents, str(tmp_path / "model"))
        .scores()[0]
        .alias("pc1")
    )
    rescored = to_sorted_pandas(
        tidy_records(spark, small_tables).select("record_id", reloaded_pc1), "record_id"
    )
    np.testing.assert_allclose(rescored["pc1"], projected["pc1"])
    assert len(read_report(tmp_path / "summary.json")["reconstruction_errors"]) == 5


def test_pca_regression_r2_matches_least_squares(spark, small_tables):
    points = load_standardised_points(small_tables, "tidy", MEASURES)
    features, y = points[:, :-1], points[:, -1]
    expected = [
        1 - np.linalg.lstsq(x, y)[1][0] / len(y)
        for x in (features, features @ compute_principal_axes(features)[:2].T)
    ]
    actual = components.pca_regression_check(spark, small_tables).first()
    assert tuple(actual) == pytest.approx((len(y), *expected))


def test_kmeans_sweep_and_zone_silhouettes(spark, small_tables):
    points = load_standardised_points(small_tables, "clean", MEASURES)
    distance_matrix = brute_force.distances(points.astype("f4"), points.astype("f4"))
    sweep = to_sorted_pandas(personas.kmeans_sweep(spark, small_tables), "k")
    assert (
        sweep["k"].tolist() == [2, 3, 4, 5, 6, 7]
        and sweep["inertia"].is_monotonic_decreasing
    )
    for k, centres, inertia, silhouette in sweep.itertuples(index=False):
        centre_distances = brute_force.distances(np.stack(centres), points)
        labels = centre_distances.argmin(axis=0)
        assert len(set(labels)) == k and inertia == pytest.approx(
            (centre_distances.min(axis=0) ** 2).sum()
        )
        assert inertia <= 1.02 * brute_force.best_inertia(points, k)
        assert silhouette == pytest.approx(
            brute_force.silhouettes(distance_matrix, labels).mean(), abs=0.005
        )

    classified = to_sorted_pandas(
        segments.classify_zones(spark, small_tables), "record_id"
    )
    zones = classified["scoring_zone"].to_numpy()
    exact_scores = brute_force.silhouettes(distance_matrix, zones)
    for name, count, silhouette in segments.zone_silhouettes(
        spark, small_tables
    ).collect():
        zone_scores = exact_scores if name == "all" else exact_scores[zones == name]
        assert (count, silhouette) == (
            len(zone_scores),
            pytest.approx(zone_scores.mean(), abs=0.005),
        )


def test_personas_are_ranked_by_yield_and_model_round_trips(
    spark, small_tables, tmp_path
):
    actual = to_sorted_pandas(
        personas.kmeans_personas(spark, small_tables, str(tmp_path)), "record_id"
    )
    points = load_standardised_points(small_tables, "clean", MEASURES)
    labels = actual["cluster_id"].to_numpy()
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in (1, 2, 3)])
    assert means[0, -1] > means[1, -1] > means[2, -1]
    assert (
        brute_force.distances(means, points).argmin(axis=0) + 1 == labels
    ).mean() > 0.99
    profiles = read_report(tmp_path / "summary.json")["personas"]
    assert {p["persona"]: p["record_count"] for p in profiles} == dict(
        actual["persona"].value_counts()
    )
    yields = view(small_tables, "clean")["crop_yield"].groupby(labels).mean()
    np.testing.assert_allclose([p["means"]["crop_yield"] for p in profiles], yields)
    reloaded_cluster = (
        load_model(spark, CentreModel, str(tmp_path / "model"))
        .cluster()
        .alias("position")
    )
    rescored = to_sorted_pandas(
        clean_records(spark, small_tables).select("record_id", reloaded_cluster),
        "record_id",
    )
    assert (rescored["position"] + 1 == labels).all()

    projected = to_sorted_pandas(personas.persona_map(spark, small_tables), "record_id")
    assert projected[list(actual)].equals(actual)
    np.testing.assert_allclose(
        projected[["pc1", "pc2"]],
        points @ compute_principal_axes(points)[:2].T,
        atol=1e-8,
    )


def test_successive_ward_cuts_differ_by_minimum_variance_merge(
    spark, small_tables, tmp_path
):
    actual = to_sorted_pandas(
        hierarchies.hierarchical_clusters(spark, small_tables, str(tmp_path)),
        "record_id",
    )
    points = load_standardised_points(small_tables, "tidy", NUMERIC_FEATURES)
    cuts = np.stack(actual["cuts"]).T
    for k, cut in enumerate(cuts, start=2):
        assert list(dict.fromkeys(cut)) == list(range(1, k + 1))
    for coarse, fine in itertools.pairwise(cuts):
        merged = [
            np.where(fine == a, b, fine)
            for a, b in itertools.combinations(set(fine), 2)
        ]
        min_wcss = min(
            brute_force.within_cluster_sum_of_squares(points, labels)
            for labels in merged
        )
        assert brute_force.within_cluster_sum_of_squares(
            points, coarse
        ) == pytest.approx(min_wcss)
    assert brute_force.within_cluster_sum_of_squares(
        points, cuts[-1]
    ) < 1.25 * brute_force.best_inertia(points, 7)
    report = read_report(tmp_path / "summary.json")
    best_k = actual["best_k"][0]
    assert str(best_k) == max(report["silhouettes"], key=report["silhouettes"].get)
    assert (actual["cluster_id"] == cuts[best_k - 2]).all() and len(
        report["cophenetic_correlations"]
    ) == 4
    assert read_csv(tmp_path / "merges")["point_count"].iloc[-1] == len(points)


def test_profile_dendrograms(spark, tmp_path):
    rng = np.random.default_rng(16)
    rows = [
        make_crop_record(
            n,
            state=" abcdÉ"[n % 6],
            season=["Wet ", "Wet", "dry"][n % 5 % 3],
            area=rng.lognormal(),
            pesticide=n,
        )
        for n in range(90)
    ]
    data_dir = write_table(tmp_path, "crop_records", rows)
    records = view(data_dir, "clean")
    records[list(NUMERIC_FEATURES)] = load_standardised_points(
        data_dir, "clean", NUMERIC_FEATURES
    )
    profiles = (
        records.groupby(["state", "season"])[list(NUMERIC_FEATURES)].mean().to_numpy()
    )
    merges = to_sorted_pandas(
        hierarchies.linkage_merges(spark, data_dir), "merge_no"
    ).set_index(["linkage", "merge_no"])
    pairs = np.triu_indices(len(profiles), 1)
    for linkage, pair_count, correlation in hierarchies.cophenetic_correlations(
        spark, data_dir
    ).collect():
        expected, heights = brute_force.linkage(profiles, linkage)
        np.testing.assert_allclose(merges.loc[linkage], expected)
        exact = np.corrcoef(
            brute_force.distances(profiles, profiles)[pairs], heights[pairs]
        )[0, 1]
        assert (pair_count, correlation) == (45, pytest.approx(exact))


def test_density_clusters(spark, tiny_tables, tmp_path):
    actual = to_sorted_pandas(
        segments.density_clusters(spark, tiny_tables, str(tmp_path)), "record_id"
    )
    labels, is_core = brute_force.dbscan(
        load_standardised_points(tiny_tables, "tidy", NUMERIC_FEATURES), 1.0, 10
    )
    assert (actual["cluster_id"] == labels).all() and (
        actual["is_core"] == is_core
    ).all()
    report = read_report(tmp_path / "summary.json")
    assert (report["cluster_count"], report["noise_count"]) == (
        labels.max() + 1,
        (labels < 0).sum(),
    )
    assert read_csv(tmp_path / "cluster_sizes")["record_count"].sum() == len(labels)


def test_single_linkage_tree(spark, tiny_tables):
    actual = to_sorted_pandas(
        hierarchies.single_linkage_tree(spark, tiny_tables), "merge_no"
    )
    heights = brute_force.spanning_tree_heights(
        load_standardised_points(tiny_tables, "tidy", NUMERIC_FEATURES)
    )
    assert actual["merge_no"].tolist() == list(range(len(heights)))
    np.testing.assert_allclose(actual["height"], heights)


def test_nearest_neighbours_and_k_distance_curve(spark, tiny_tables):
    neighbours, distances = brute_force.find_nearest_neighbours(
        load_standardised_points(tiny_tables, "tidy", NUMERIC_FEATURES), 9
    )
    actual = to_sorted_pandas(
        similarity.nearest_records(spark, tiny_tables), "record_id", "place"
    )
    ids = view(tiny_tables, "tidy")["record_id"].to_numpy()
    assert actual["neighbour_id"].tolist() == ids[neighbours[:, :5]].ravel().tolist()
    curve = to_sorted_pandas(similarity.k_distance_curve(spark, tiny_tables), "place")
    assert curve["place"].tolist() == list(range(1, len(ids) + 1))
    np.testing.assert_allclose(curve["k_distance"], np.sort(distances[:, -1]))


def test_approx_nearest_neighbours_on_one_hot_encoded_features(spark, tiny_tables):
    records = view(tiny_tables, "clean")
    points = brute_force.impute_and_standardise(
        brute_force.one_hot_encode(records, slice(None), drop_first=True)
    )
    actual = to_sorted_pandas(
        similarity.approx_nearest_records(spark, tiny_tables), "record_id", "place"
    )
    np.testing.assert_allclose(
        actual["distance"], brute_force.find_nearest_neighbours(points, 5)[1].ravel()
    )


def test_density_cluster_map_matches_cluster_labels_and_pca_projection(
    spark, tiny_tables
):
    projected = to_sorted_pandas(
        segments.density_cluster_map(spark, tiny_tables), "record_id"
    )
    clusters = to_sorted_pandas(
        segments.density_clusters(spark, tiny_tables), "record_id"
    )
    assert projected["cluster_id"].equals(clusters["cluster_id"])
    points = brute_force.impute_and_standardise(
        view(tiny_tables, "tidy")[list(NUMERIC_FEATURES)]
    )
    expected = brute_force.project_pca_2d(np.asarray(points))
    np.testing.assert_allclose(projected.filter(like="pc"), expected, atol=1e-9)
