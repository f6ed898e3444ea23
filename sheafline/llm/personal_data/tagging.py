"""Train the PII tagger and apply it to the texts in a DataFrame."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheafline.llm.personal_data import crf, graphs, patterns
from sheafline.llm.personal_data.examples import generate_synthetic_examples
from sheafline.llm.personal_data.patterns import Span
from sheafline.llm.texts import lengths_to_offsets, apply_text_udf

LABELS = (None, "name", "phone", "card", "national_id")

# CRF predictions are reported under separate kinds to distinguish them from pattern matches.
INFERRED_KINDS = {
    "name": "name",
    "phone": "phone_mention",
    "card": "card_mention",
    "national_id": "national_id",
}
KINDS = (*patterns.KINDS, *INFERRED_KINDS.values())

# Default maximum number of training texts.
TRAINING_TEXTS = 250

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Features describe shape and context, never an actual name or number."""

    features: dict[str, int]
    potentials: crf.Potentials

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the pattern and CRF-predicted spans for each text, ordered by kind and start."""
        spans_by_text, text_graphs = zip(*map(_read, texts))
        labels = self.potentials.beliefs(
            _build_random_field(text_graphs, self.features)
        )[0].argmax(axis=1)
        offsets = lengths_to_offsets([len(graph.tokens) for graph in text_graphs])
        for spans, graph, token_labels in zip(
            spans_by_text, text_graphs, np.split(labels, offsets[1:-1])
        ):
            spans += _decode_spans(graph, token_labels.tolist())
        return list(spans_by_text)


def fit_tagger(
    examples: Iterable[tuple[str, Sequence[Span]]] | None = None,
    max_texts: int = TRAINING_TEXTS,
) -> Tagger:
    """Train on texts annotated with the span kinds in ``LABELS``. Defaults to synthetic examples."""
    text_graphs, labels = [], []
    for text, spans in islice(
        examples or generate_synthetic_examples(max_texts), max_texts
    ):
        text_graphs.append(_read(text)[1])
        char_labels = np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            char_labels[start:end] = LABELS.index(kind)
        labels += [char_labels[token.start] for token in text_graphs[-1].tokens]
    feature_names = {
        name
        for graph in text_graphs
        for token in graph.tokens
        for name in token.features
    }
    feature_ids = {name: index for index, name in enumerate(sorted(feature_names))}
    shape = len(feature_ids), len(LABELS), graphs.SKIP_EDGES.stop
    field = _build_random_field(text_graphs, feature_ids)
    return Tagger(
        feature_ids, crf.fit_potentials(field, np.array(labels, np.int64), *shape)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each row's full ``text``.

    Spans are ``(kind, start, end)`` in code points, end exclusive, sorted in ``KINDS`` order and then
    by start. The CRF never removes or overlaps a pattern span, and leaves a token untagged if its
    labels tie. A null or empty text has no spans. Other columns pass through, but an existing
    ``spans`` column is replaced. Duplicate rows get equal spans, and empty input gives empty output.
    """
    tagger = tagger or fit_tagger()

    def tag_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            tagger.spans(texts.fill_null("").to_pylist()), _SPANS_ARROW_TYPE
        )

    return docs.withColumn(
        "spans", apply_text_udf(col("text"), _SPANS_SCHEMA, lambda: tag_batch)
    )


def _read(text: str) -> tuple[list[Span], graphs.Graph]:
    number_runs = list(patterns.NUMBER_RUN.finditer(text))
    spans = patterns.find_pattern_spans(text, number_runs)
    return spans, graphs.build_token_graph(text, number_runs, spans)


def _build_random_field(
    text_graphs: Sequence[graphs.Graph], feature_ids: dict[str, int]
) -> crf.RandomField:
    """Build one random field from the disjoint union of the graphs, ignoring unknown features."""
    size, features, edges, weights = 0, [], [], []
    for graph in text_graphs:
        for node, token in enumerate(graph.tokens, size):
            features += [
                (node, feature_ids[name])
                for name in token.features
                if name in feature_ids
            ]
        edges += [
            (size + tail, size + head, kind) for tail, head, kind, _ in graph.edges
        ]
        weights += [weight for *_, weight in graph.edges]
        size += len(graph.tokens)
    features = np.array(features, np.int64)
    edges = np.array(edges, np.int64)
    return crf.RandomField(
        size, features.reshape(-1, 2).T, edges.reshape(-1, 3).T, np.array(weights)
    )


def _decode_spans(graph: graphs.Graph, labels: list[int]) -> list[Span]:
    """Convert token labels to spans, merging chained tokens that share a label."""
    chained = {head for _, head, kind, _ in graph.edges if kind in graphs.CHAIN_EDGES}
    spans: list[Span] = []
    for index, (token, label) in enumerate(zip(graph.tokens, labels)):
        if not label or token.cover:
            continue
        if index in chained and labels[index - 1] == label:
            spans[-1] = spans[-1]._replace(end=token.end)
        else:
            spans.append(Span(INFERRED_KINDS[LABELS[label]], token.start, token.end))
    return sorted(spans, key=lambda span: KINDS.index(span.kind))
