"""Classifiers reach the expected accuracy and predict the same after a save/load round trip."""

import numpy as np
import pandas as pd
import pytest

from sheafline.models.convergence import ConvergenceWarning
from sheafline.models.kernel_svm import fit_kernel_svm
from sheafline.models.logistic import fit_logistic
from sheafline.models.neural_net import (
    MAX_EPOCHS,
    EARLY_STOPPING_PATIENCE,
    fit_neural_net,
)
from sheafline.operators.encoding import fit_standardised_space
from sheafline.sources.saved_models import load_model, save_model
from tests.support import to_sorted_pandas


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(18)
    x = rng.uniform(-1, 1, 900)
    kind = rng.choice(["a", "b"], 900)
    labels = {"separable": x + (kind == "a") > 0.5, "crossed": (x > 0) == (kind == "a")}
    features_pdf = pd.DataFrame(
        {"id": np.arange(900), "x": x * 1e6, "flat": 3.0, "kind": kind}
    )
    return spark.createDataFrame(features_pdf.join(pd.DataFrame(labels).astype(int)))


@pytest.mark.parametrize(
    ("fit", "label"),
    [
        (fit_logistic, "separable"),
        (fit_kernel_svm, "crossed"),
        (fit_neural_net, "crossed"),
    ],
)
def test_held_out_accuracy_before_and_after_saving(spark, rows, tmp_path, fit, label):
    train_df = rows.where("id < 700")
    test_df = rows.where("id >= 700")
    model = fit(
        train_df, "id", fit_standardised_space(train_df, ["x", "flat"], ["kind"]), label
    )
    predictions = to_sorted_pandas(model.transform(test_df), "id")
    assert (predictions["predicted"] == predictions[label]).mean() > 0.9

    save_model(spark, model, str(tmp_path / "model"))
    reloaded = load_model(spark, type(model), str(tmp_path / "model"))
    assert to_sorted_pandas(reloaded.transform(test_df.repartition(7)), "id").equals(
        predictions
    )


def test_neural_net_stops_early_or_emits_convergence_warning(rows, recwarn):
    space = fit_standardised_space(rows, ["x"], ["kind"])
    losses = fit_neural_net(rows, "id", space, "crossed").validation_losses
    improvements = -np.diff(np.minimum.accumulate(losses))
    assert len(losses) < MAX_EPOCHS
    assert (
        improvements[-EARLY_STOPPING_PATIENCE:].sum()
        < 1e-3
        <= improvements[-EARLY_STOPPING_PATIENCE - 1 : -1].sum()
    )
    assert ConvergenceWarning not in [warning.category for warning in recwarn]
    with pytest.warns(ConvergenceWarning, match="after 2 steps"):
        fit_neural_net(rows, "id", space, "crossed", max_passes=2)
