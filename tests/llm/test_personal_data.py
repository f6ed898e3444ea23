"""PII patterns agree with reference regexes, and the CRF adds entities that the patterns miss.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafline.llm import jobs
from sheafline.llm.personal_data import crf, graphs, patterns
from sheafline.llm.personal_data.examples import generate_synthetic_examples
from sheafline.llm.personal_data.tagging import find_personal_data, fit_tagger
from tests.llm.support import make_documents_df, generate_text, read_sample_rows


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = (
            sum(divmod(int(d) << i % 2, 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger()


def extract_entities(tagger, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in tagger.spans([text])[0]]


TEXT_FRAGMENTS = [
    *"a@.+- ()0é٣",
    "b.c",
    "1.2",
    "255.",
    "256",
    "4111 ",
    "0000000",
    "+1 ",
    "Mr ",
    "Ab",
]


@settings(deadline=None, database=None, max_examples=1_500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_pattern_spans_match_reference_and_do_not_overlap_crf_spans(tagger, text):
    pattern_spans, (actual,) = reference_spans(text), tagger.spans([text])
    assert actual[: len(pattern_spans)] == pattern_spans
    for crf_span in actual[len(pattern_spans) :]:
        assert crf_span.kind not in patterns.KINDS
        assert all(
            crf_span.end <= start or end <= crf_span.start
            for _, start, end in pattern_spans
        )


@pytest.mark.parametrize(
    ("closing_edges", "error"), [([], 1e-9), ([(0, 4, 1), (1, 3, 0)], 0.03)]
)
def test_marginals_are_exact_on_chains_and_approximate_on_loopy_graphs(
    closing_edges, error
):
    rng = np.random.default_rng(1)
    edges = [(node, node + 1, node % 2) for node in range(4)] + closing_edges
    field = crf.RandomField(
        5, np.tile(np.arange(5), (2, 1)), np.array(edges).T, np.ones(len(edges))
    )
    model = crf.Potentials(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)) / 2)
    exact = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        pairwise_score = sum(
            model.pairwise[kind, labels[src], labels[dst]] for src, dst, kind in edges
        )
        exact[range(5), labels] += np.exp(
            model.unary[range(5), labels].sum() + pairwise_score
        )
    np.testing.assert_allclose(
        model.beliefs(field)[0], exact / exact[0].sum(), atol=error
    )


def test_detecting_distant_mentions_requires_skip_edges(tagger):
    filler = "The Museum sold 1234 maps on 2020-01-02 for 19.99 each. " * 200
    text = f"Ask Dr. Quillon Varrick on +1 (017) 555-7713. {filler}Then Varrick used 555-7713."
    first_mentions = [("phone", "+1 (017) 555-7713"), ("name", "Quillon Varrick")]
    assert extract_entities(tagger, text) == [
        *first_mentions,
        ("name", "Varrick"),
        ("phone_mention", "555-7713"),
    ]
    assert extract_entities(tagger, text[46:]) == []
    chain_potentials = tagger.potentials.pairwise.copy()
    chain_potentials[graphs.SKIP_EDGES] = 0
    chain_tagger = replace(
        tagger, potentials=replace(tagger.potentials, pairwise=chain_potentials)
    )
    assert ("name", "Varrick") not in extract_entities(chain_tagger, text)


def test_training_on_annotations_detects_names_without_cue_words():
    def make_annotated_example(seed: int) -> tuple[str, list[patterns.Span]]:
        first_name, last_name, opening_word, place = (
            generate_text(seed, 4).title().split()
        )
        text = f"{first_name} {last_name} moved away. {opening_word} {last_name}. See {place}."
        matches = re.finditer(rf"({first_name} )?\b{last_name}\b", text)
        return text, [patterns.Span("name", *match.span()) for match in matches]

    trained_tagger = fit_tagger([make_annotated_example(seed) for seed in range(30)])
    entities = extract_entities(
        trained_tagger, "Alice Meyer lives here. Visit Lisbon. Ask Meyer."
    )
    assert entities == [("name", "Alice Meyer"), ("name", "Meyer")]


def test_held_out_precision_and_recall(tagger):
    texts, true_spans = zip(*generate_synthetic_examples(200, seed=1))
    expected = {(n, *span[1:]) for n, spans in enumerate(true_spans) for span in spans}
    predicted = {
        (n, start, end)
        for n, spans in enumerate(tagger.spans(texts))
        for kind, start, end in spans
        if kind not in ("email", "ip")
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


def test_handles_edge_case_rows(spark, tagger):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 🙂 x@example.org"
    rows = [(None, None), (1, ""), (2, long_text), *[(3, "from 10.0.0.1")] * 2]
    docs_df = make_documents_df(spark, rows).withColumnRenamed("hash", "spans")
    ip_spans = [("ip", 5, 13)]
    expected = [
        [],
        [],
        [("email", len(long_text) - 13, len(long_text))],
        ip_spans,
        ip_spans,
    ]
    assert [
        row.spans for row in find_personal_data(docs_df, tagger).collect()
    ] == expected
    assert find_personal_data(make_documents_df(spark, []), tagger).isEmpty()


def test_job_matches_reference_regexes_and_does_not_flag_clean_text(
    spark, small_tables
):
    findings = {
        row.doc_id: row
        for row in jobs.personal_data_findings(spark, small_tables).collect()
    }
    for doc in read_sample_rows(small_tables, "documents"):
        serialized = ",".join(
            ":".join(map(str, span)) for span in reference_spans(doc["text"])
        )
        row = findings[doc["doc_id"]]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:5]) == list(map(serialized.count, patterns.KINDS))
        assert row.spans.startswith(serialized)
        assert not row.spans or re.search("[0-9@]", doc["text"])
