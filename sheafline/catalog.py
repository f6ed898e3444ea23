"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sheafline.plans.anomalies import audit, consensus, detectors, screens
from sheafline.plans.dashboard import browser, filtered, overview
from sheafline.plans.exploration import profiles, shapes, trends
from sheafline.plans.preparation import features, ingest
from sheafline.plans.serving import (
    crops,
    dosage,
    explanations,
    holdings,
    routes,
    what_if,
)
from sheafline.plans.structure import (
    components,
    hierarchies,
    personas,
    segments,
    similarity,
)
from sheafline.plans.training import (
    baselines,
    comparison,
    experiment,
    high_yield,
    linear,
    trees,
    validation,
)
from sheafline.streaming import arrivals

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        features.sample_records,
        features.split_train_test,
        features.impute_training_medians,
        features.encode_categories,
        features.scale_numeric_splits,
        features.prepare_model_matrices,
        ingest.ingest_crop_csv,
        ingest.ingest_csv_files,
        ingest.load_cleaned_records,
        profiles.first_and_last_records,
        profiles.profile_crop_records,
        profiles.duplicate_records,
        profiles.category_overview,
        profiles.correlation_matrix,
        profiles.approx_measure_quantiles,
        profiles.approx_distinct_counts,
        shapes.iqr_outlier_report,
        shapes.measure_histograms,
        shapes.density_curves,
        shapes.box_statistics,
        shapes.high_yield_rate_by_rainfall,
        shapes.explore_crop_records,
        trends.yearly_trends,
        browser.browse_records,
        browser.literal_search,
        filtered.filtered_dashboard,
        filtered.filtered_season_shares,
        filtered.filtered_top_groups,
        filtered.filtered_yield_histograms,
        filtered.filtered_scatter_samples,
        filtered.export_filtered_records,
        overview.records_metadata,
        overview.dashboard_summary,
        baselines.regression_metrics,
        baselines.classification_metrics,
        baselines.classification_report,
        comparison.train_and_compare_regressors,
        experiment.scaling_experiment,
        high_yield.classify_high_yield,
        high_yield.knn_high_yield,
        high_yield.kernel_svm_high_yield,
        high_yield.neural_net_high_yield,
        linear.fit_multilinear_yield,
        linear.compare_linear_models,
        linear.ridge_penalty_path,
        linear.lasso_coefficients,
        trees.train_yield_forest,
        trees.forest_feature_importances,
        trees.tree_depth_sweep,
        validation.cross_validate_forest,
        validation.permutation_importances,
        components.principal_components,
        components.pca_scores,
        components.pca_reconstruction_error,
        components.pca_regression_check,
        hierarchies.hierarchical_clusters,
        hierarchies.single_linkage_tree,
        hierarchies.profile_distances,
        hierarchies.linkage_merges,
        hierarchies.cophenetic_correlations,
        personas.kmeans_sweep,
        personas.kmeans_personas,
        personas.persona_map,
        segments.classify_zones,
        segments.zone_profiles,
        segments.zone_silhouettes,
        segments.density_clusters,
        segments.density_cluster_map,
        similarity.nearest_records,
        similarity.approx_nearest_records,
        similarity.k_distance_curve,
        consensus.anomaly_consensus,
        consensus.anomaly_summary,
        audit.flagged_records,
        audit.detector_rates,
        audit.anomaly_map,
        detectors.diagnostic_features,
        detectors.isolation_forest_scores,
        detectors.isolation_score_histograms,
        detectors.local_outlier_factors,
        detectors.robust_distance_outliers,
        detectors.one_class_outliers,
        screens.root_cause_screen,
        screens.outlier_deviation_profile,
        crops.eligible_crops,
        crops.recommend_crops,
        dosage.optimize_dosage,
        holdings.validate_batch_requests,
        holdings.score_batch_requests,
        holdings.batch_totals,
        holdings.portfolio_totals,
        routes.least_cost_paths,
        what_if.predict_yield_requests,
        what_if.sensitivity_curves,
        what_if.advisory_reports,
        explanations.coaching_tips,
        explanations.explain_yield_predictions,
        arrivals.stream_clean_records,
        arrivals.stream_yield_totals,
        arrivals.stream_score_requests,
        arrivals.stream_anomaly_screen,
    )
}
