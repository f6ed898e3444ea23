"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear SVMs trained on hashed character n-grams. An SVM
trained on just two related languages can devote all its weights to distinguishing them.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from sheafline.llm.frames import sanitize_text, materialize
from sheafline.llm.linear_svm import fit_linear_svm
from sheafline.llm.texts import (
    CaseFolder,
    FoldedTexts,
    lengths_to_offsets,
    pack_binary_column,
    apply_text_udf,
    iter_text_slices,
    unpack_binary_column,
)
from sheafline.operators.bounded import (
    broadcast,
    collect_bounded,
    group_by_task,
    create_local_dataframe,
)
from sheafline.operators.sampling import exact_group_samples

UNDETERMINED = "und"

# Maximum number of distinct training texts per class of each binary SVM, sampled by hash.
TEXTS_PER_SIDE = 1_000

# Limits the size of the model, which is broadcast to every executor.
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = 8


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over ``size`` classes. ``machines`` has one weight row per pair, bias last."""

    size: int
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and that class's lowest pairwise probability.

        That probability also breaks ties. Under the squared hinge loss, a margin ``m`` gives the
        probability estimate ``(1 + m) / 2`` (Zhang 2004).
        """
        margins = features @ self.machines[:, :-1].T + self.machines[:, -1]
        first, second = np.triu_indices(self.size, 1)
        pairwise_probs = np.ones((len(features), self.size, self.size))
        pairwise_probs[:, first, second] = np.clip((1 + margins) / 2, 0, 1)
        pairwise_probs[:, second, first] = 1 - pairwise_probs[:, first, second]
        min_probs = pairwise_probs.min(axis=2)
        predictions = ((pairwise_probs > 0.5).sum(axis=2) + min_probs / 2).argmax(
            axis=1
        )
        return predictions, min_probs[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Language families, with one classifier between the families and one within each family."""

    families: list[list[str]]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a ``(lang, score)`` struct for each full text, with a score from 0 to 1.

        Texts that are null or have no letters get ``UNDETERMINED`` with score 0, as do all texts
        if the model has no languages. Exact ties resolve to the language listed first.
        """
        broadcast_model = broadcast(spark, self)

        def make_classifier():
            case_folder = CaseFolder()
            return lambda texts: broadcast_model.value.classify(texts, case_folder)

        return apply_text_udf(text, "lang string, score double", make_classifier)

    def classify(self, texts: pa.Array, case_folder: CaseFolder) -> pa.StructArray:
        """Classify a batch of texts on an executor; see ``predict``."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letters = np.asarray(
                pc.match_substring_regex(texts, _LETTER).fill_null(False)
            )
            features = _extract_features(case_folder.fold(texts))
            family_ids, family_probs = self.between.decide(features)
            for family_id, (members, classifier) in enumerate(
                zip(self.families, self.within)
            ):
                rows = np.flatnonzero(has_letters & (family_ids == family_id))
                member_ids, member_probs = classifier.decide(features[rows])
                languages[rows] = np.array(members, object)[member_ids]
                scores[rows] = (family_probs[rows] * member_probs).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    families: Sequence[Sequence[str]] | None = None,
    texts_per_side: int = TEXTS_PER_SIDE,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, training all SVMs in parallel with one task each.

    If ``families`` is omitted, languages are clustered by n-gram similarity. Otherwise, each
    unlisted language forms its own family. Rows with no label or no letters are ignored, as are
    other columns, and texts are deduplicated. Empty input produces a model with no languages.
    """
    spark = labelled_df.sparkSession
    schema = "lang string, place int, indices binary, values binary"
    examples_df = materialize(
        _sample_per_language(labelled_df, texts_per_side).mapInArrow(_examples, schema)
    )
    profiles_df = examples_df.groupBy("lang").applyInArrow(
        _compute_language_profile, "lang string, profile binary"
    )
    profiles = dict(sorted(collect_bounded(profiles_df, MAX_LANGUAGES, "languages")))
    groups = (
        _cluster_languages(profiles)
        if families is None
        else _complete_families(families, list(profiles))
    )
    class_sets = [groups, *([[language] for language in group] for group in groups)]
    class_pairs = [
        pair for classes in class_sets for pair in itertools.combinations(classes, 2)
    ]
    assignments = [
        (task, language, sign, math.ceil(texts_per_side / len(class_languages)))
        for task, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1.0, -1.0), pair)
        for language in class_languages
    ]
    assignments = create_local_dataframe(
        spark, assignments, "task int, lang string, sign double, quota int"
    )
    training_df = examples_df.join(F.broadcast(assignments), "lang").filter(
        "place <= quota"
    )
    weights_df = group_by_task(training_df, len(class_pairs)).applyInArrow(
        _fit_binary_classifier, "task int, weights binary"
    )
    weights, _ = unpack_binary_column(
        weights_df.toArrow().sort_by("task")["weights"], np.float32
    )
    split_offsets = lengths_to_offsets(
        [math.comb(len(classes), 2) for classes in class_sets]
    )[1:-1]
    weight_matrices = np.split(weights.reshape(-1, _NUM_FEATURES + 1), split_offsets)
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(len(classes), matrix)
        for classes, matrix in zip(class_sets, weight_matrices)
    )
    return LanguageModel(groups, family_classifier, language_classifiers)


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows with a language score of at least ``min_score``, unchanged.

    Texts that are null or have no letters are always dropped. An empty model keeps all others.
    """
    valid_df = docs_df.filter(col("text").rlike(_LETTER))
    if not model.families:
        return valid_df
    return valid_df.filter(
        model.predict(docs_df.sparkSession, col("text"))["score"] >= min_score
    )


def _sample_per_language(labelled_df: DataFrame, count: int) -> DataFrame:
    """Sample each language's lowest-hash texts, ranked in ``place``. Other texts are not shuffled."""
    valid_df = labelled_df.select("lang", sanitize_text("text").alias("text")).filter(
        "lang IS NOT NULL"
    )
    valid_df = valid_df.filter(col("text").rlike(_LETTER)).withColumn(
        "draw", xxhash64("text")
    )
    hashes_df = materialize(valid_df.select("lang", "draw").distinct())
    collect_bounded(hashes_df.select("lang").distinct(), MAX_LANGUAGES, "languages")
    sampled_hashes_df = F.broadcast(
        exact_group_samples(hashes_df, "lang", "draw", count)
    )
    return (
        valid_df.join(sampled_hashes_df, ["lang", "draw"])
        .select("lang", "place", "text")
        .distinct()
    )


def _extract_features(texts: FoldedTexts) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    num_rows = len(texts.bounds) - 1
    row_offsets = np.repeat(np.arange(num_rows) * _NUM_FEATURES, np.diff(texts.bounds))
    counts = np.zeros(num_rows * _NUM_FEATURES + 1)
    hashes = np.zeros_like(texts.codes)
    for shift in range(_MAX_NGRAM_SIZE):
        shifted_codes = texts.codes[shift:]
        hashes = (
            hashes[: len(shifted_codes)] + shifted_codes + np.uint32(1)
        ) * _HASH_MULTIPLIER
        buckets = row_offsets[: len(shifted_codes)] + (hashes >> (32 - _FEATURE_BITS))
        # N-grams that cross a text boundary go to an extra bucket that is discarded.
        cross_boundary = (texts.bounds[1:-1, None] - np.arange(1, shift + 1)).ravel()
        buckets[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(buckets))]
        ] = (len(counts) - 1)
        counts += np.bincount(buckets, minlength=len(counts))
    counts = counts[:-1].reshape(num_rows, _NUM_FEATURES)
    counts /= np.maximum(1, counts.sum(axis=1, keepdims=True))
    return np.sqrt(counts, out=counts)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield two sparse examples per text: the full text, and an excerpt to cover short inputs."""
    case_folder = None
    for batch in batches:
        case_folder = case_folder or CaseFolder()
        excerpts = map(
            _extract_excerpt, batch["text"].to_pylist(), batch["place"].to_pylist()
        )
        for texts in (batch["text"], pa.array(excerpts, pa.string())):
            labels = batch.select(["lang", "place"])
            for text_slice in iter_text_slices(texts):
                features = _extract_features(case_folder.fold(text_slice))
                rows, indices = np.nonzero(features)
                offsets = np.searchsorted(rows, np.arange(len(text_slice) + 1))
                values = pack_binary_column(
                    features[rows, indices].astype(np.float32), offsets
                )
                output = labels[: len(text_slice)]
                labels = labels[len(text_slice) :]
                output = output.append_column(
                    "indices", pack_binary_column(indices.astype(np.uint16), offsets)
                )
                yield output.append_column("values", values)


def _extract_excerpt(text: str, place: int) -> str:
    words = text.split()
    middle = len(words) // 2
    return " ".join(words[middle : middle + 1 + place % _EXCERPT_WORDS])


def _compute_language_profile(examples: pa.Table) -> pa.Table:
    """Return the L2-normalized centroid of a language's examples."""
    examples = examples.sort_by([("place", "ascending"), ("values", "ascending")])
    indices, _ = unpack_binary_column(examples["indices"], np.uint16)
    feature_sums = np.bincount(
        indices, unpack_binary_column(examples["values"], np.float32)[0], _NUM_FEATURES
    )
    profile = (feature_sums / np.linalg.norm(feature_sums)).tobytes()
    return pa.table({"lang": examples["lang"][:1], "profile": [profile]})


def _cluster_languages(profiles: dict[str, bytes]) -> list[list[str]]:
    """Cluster ``n`` languages by average linkage into about ``sqrt(n)`` similarly sized families."""
    languages = list(profiles)
    vectors = np.array([np.frombuffer(profiles[language]) for language in languages])
    similarity = vectors @ vectors.T
    clusters = [[index] for index in range(len(languages))]
    target_count = math.ceil(math.sqrt(len(languages)))

    def score_merge(pair: tuple[list[int], list[int]]) -> tuple[bool, float]:
        return (
            len(pair[0]) + len(pair[1]) <= target_count,
            similarity[pair[0]][:, pair[1]].mean(),
        )

    while len(clusters) > target_count:
        first, second = max(itertools.combinations(clusters, 2), key=score_merge)
        clusters.remove(second)
        first.extend(second)
    return [[languages[index] for index in sorted(cluster)] for cluster in clusters]


def _complete_families(
    families: Sequence[Sequence[str]], languages: list[str]
) -> list[list[str]]:
    known_families = [
        [language for language in family if language in languages]
        for family in families
    ]
    assigned = set(itertools.chain(*known_families))
    return [
        *filter(None, known_families),
        *([language] for language in languages if language not in assigned),
    ]


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "place", "values")]
    )
    indices, offsets = unpack_binary_column(examples["indices"], np.uint16)
    values, _ = unpack_binary_column(examples["values"], np.float32)
    weights = fit_linear_svm(
        indices, values, offsets, examples["sign"].to_numpy(), _NUM_FEATURES
    )
    return pa.table(
        {"task": examples["task"][:1], "weights": [weights.astype("f4").tobytes()]}
    )
