"""Tests language identification accuracy on held-out texts, including closely related languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheafline.llm import jobs
from sheafline.llm.language_id import fit_language_model, filter_by_language_score
from sheafline.llm.linear_svm import fit_linear_svm
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns

# Synthetic languages in three families; alphabets within a family differ by a single letter.
ALPHABETS = {
    "a1": "aeklmnt",
    "a2": "aeklmnd",
    "b1": "ouprszä",
    "b2": "ouprszö",
    "c": "абвгде",
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def predict_languages(spark, model, texts) -> list[tuple]:
    df = make_labelled_df(spark, [("misleading", text) for text in texts])
    return [
        tuple(row[0]) for row in df.select(model.predict(spark, col("text"))).collect()
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, generate_text(n, 30, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    return make_labelled_df(
        spark, rows + rows[:1] * 150 + [(None, "no label"), ("x", None), ("y", "12")]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, texts_per_side=50)


def test_detects_families_and_distinguishes_related_languages(spark, model):
    assert model.families == [["a1", "a2"], ["b1", "b2"], ["c"]]
    true_labels = [lang for lang in ALPHABETS for _ in range(20)]
    texts = [
        generate_text(100 + n, 15, ALPHABETS[lang])
        for n, lang in enumerate(true_labels)
    ]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == true_labels


def test_explicit_families_and_repartitioning_give_same_svm_weights(training, model):
    refitted_model = fit_language_model(
        training.repartition(5), [["a1", "a2", "zz"], ["b1", "b2"]], 50
    )
    assert refitted_model.families == model.families
    np.testing.assert_array_equal(
        refitted_model.between.machines, model.between.machines
    )


def test_handles_edge_case_texts(spark, model):
    long_text = (
        generate_text(1, 2_000, ALPHABETS["a1"])
        + " "
        + generate_text(2, 150_000, ALPHABETS["b2"])
    )
    predictions = predict_languages(
        spark, model, [None, "", "12 🙂 ...", long_text, long_text, "б"]
    )
    assert predictions[:3] == [("und", 0.0)] * 3 and predictions[3] == predictions[4]
    assert [lang for lang, _ in predictions[4:]] == ["b2", "c"]
    docs_df = make_labelled_df(spark, [("a1", None), ("a1", "42"), (None, long_text)])
    assert (
        filter_by_language_score(docs_df, model, 0.4).collect() == docs_df.collect()[2:]
    )


def test_handles_zero_or_one_training_language(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert (
        filter_by_language_score(
            make_labelled_df(spark, [(None, "word"), (None, "")]), empty_model, 0.4
        ).count()
        == 1
    )
    single_language_model = fit_language_model(
        make_labelled_df(spark, [("en", "word")])
    )
    assert predict_languages(spark, single_language_model, ["other"]) == [("en", 1.0)]
    assert predict_languages(spark, single_language_model, []) == []


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(2)
    features = np.column_stack([rng.normal(size=(60, 3)), np.ones(60)])
    labels = np.sign(features[:, 0] + rng.normal(size=60))
    csr_arrays = np.tile([0, 1, 2], 60), features[:, :3].ravel(), np.arange(0, 181, 3)
    weights = np.zeros(4)
    for _ in range(5_000):
        weights -= 1e-3 * (
            weights
            - 8 * (labels * np.maximum(0, 1 - labels * (features @ weights))) @ features
        )
    np.testing.assert_allclose(
        fit_linear_svm(*csr_arrays, labels, 3), weights, atol=0.05
    )


def test_job_is_accurate_on_held_out_documents(spark, small_tables):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(small_tables, "documents")
    }
    predictions = jobs.document_languages(spark, small_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
