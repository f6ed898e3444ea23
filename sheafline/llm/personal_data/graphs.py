"""Build the skip-chain graph of a text (Sutton and McCallum 2004).

Nodes are candidate PII tokens: digit groups and capitalized words. All other tokens are treated as
non-PII and only provide context. Chain edges connect adjacent tokens. Skip edges connect a token
with direct evidence to identical or similar tokens anywhere in the text. They also connect repeated
mentions of a word that has no evidence.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from sheafline.llm.personal_data.patterns import Span, is_card_number

SPACED, JOINED, AFTER_OPENER = CHAIN_EDGES = range(3)
SAME_WORD, SAME_DIGITS, SIMILAR_WORD, SIMILAR_DIGITS, BARE_REPEAT = SKIP_EDGES = range(
    3, 8
)

# Context words that signal PII, in English, German, French and Spanish.
CUES = {
    "title": "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora".split(
        "|"
    ),
    "naming": "name is|Name:|signed by|Dear|heiße|m'appelle|me llamo".split("|"),
    "phone": "call|phone|tel|mobile|fax|telefon|téléphone|teléfono".split("|"),
    "card": "card|ending in|visa|karte|carte|tarjeta".split("|"),
    "national_id": "ssn|social security number|passport|ausweis|passeport|dni".split(
        "|"
    ),
}

_NAME_CUE = re.compile(rf"({'|'.join(CUES['title'] + CUES['naming'])})\.? ")
_NUMBER_CUES = {
    cue: kind for kind in ("phone", "card", "national_id") for cue in CUES[kind]
}
_NUMBER_CUE = re.compile(rf"\b({'|'.join(_NUMBER_CUES)})\b[^0-9\n]{{0,12}}\Z")
_CUE_WINDOW_CHARS = 40
_WORD = re.compile(r"[^\W\d_]+")
_MAYBE_CAPITALIZED = re.compile(r"[^a-z _\W\d](?<![^\W\d_].)[^\W\d_]*")
_DIGITS = re.compile("[0-9]+")
_DIGIT_SHAPE_TABLE = str.maketrans("123456789", "0" * 9)
_MAX_SHAPE_CHARS = 24
_SENTENCE_START_FEATURE = "opens a sentence"

# A digit group at least this long is a standalone number and is never chained to adjacent tokens.
_WHOLE_NUMBER = 12

# Cap on the total weight of the messages a token receives from its repeated mentions.
_MAX_ECHOES = 2


@dataclass(slots=True)
class Token:
    """A graph node. Similar tokens share a ``key``; ``cover`` is the enclosing pattern span."""

    start: int
    end: int
    text: str
    key: str
    features: list[str]
    has_evidence: bool = False
    cover: Span | None = None


@dataclass(frozen=True)
class Graph:
    """Tokens in text order, and edges as ``(tail, head, type, weight)``."""

    tokens: list[Token]
    edges: list[tuple[int, int, int, float]]


def build_token_graph(
    text: str, number_runs: list[re.Match], spans: list[Span]
) -> Graph:
    """Build the token graph for a whole text, given its digit runs and pattern spans."""
    tokens = [
        *_extract_number_tokens(text, number_runs),
        *_extract_name_tokens(text, spans),
    ]
    tokens.sort(key=lambda token: token.start)
    starts = [token.start for token in tokens]
    for span in spans:
        for token in tokens[
            bisect_left(starts, span.start) : bisect_left(starts, span.end)
        ]:
            token.cover, token.features = span, [f"within {span.kind}"]
            token.has_evidence = span.kind in ("card", "phone")
    tokens = [token for token in tokens if token.cover is None or token.has_evidence]
    return Graph(
        tokens, [*_build_chain_edges(text, tokens), *_build_skip_edges(tokens)]
    )


def _extract_number_tokens(text: str, runs: list[re.Match]) -> Iterator[Token]:
    for run in runs:
        shape = run[0].rstrip(" ().-")[:_MAX_SHAPE_CHARS].translate(_DIGIT_SHAPE_TABLE)
        cue = _NUMBER_CUE.search(
            text[max(0, run.start() - _CUE_WINDOW_CHARS) : run.start()].lower()
        )
        context = ["number", f"shape {shape}", f"cue {cue and _NUMBER_CUES[cue[1]]}"]
        for group in _DIGITS.finditer(text, *run.span()):
            digits = group[0]
            features = [*context, f"digits {min(len(digits), _WHOLE_NUMBER)}"]
            if is_card := len(digits) > _WHOLE_NUMBER and is_card_number(digits):
                features.append("passes Luhn")
            key = digits[-4:] if len(digits) >= 3 else ""
            start, end = group.span()
            start -= len(digits) <= 4 and text[start - 1 : end + 1] == f"({digits})"
            yield Token(start, end, digits, key, features, is_card or cue is not None)


def _extract_name_tokens(text: str, spans: list[Span]) -> list[Token]:
    cues = {
        cue.end(): "title" if cue[1] in CUES["title"] else "naming"
        for cue in _NAME_CUE.finditer(text)
        if not text[cue.start() - 1 : cue.start()].isalpha()
    }
    local_parts = (
        text[start:end].partition("@")[0]
        for kind, start, end in spans
        if kind == "email"
    )
    email_bigrams = {
        pair for part in local_parts for pair in pairwise(_WORD.findall(part.lower()))
    }
    vocabulary = set(_WORD.findall(" ".join(set(text.split())))).difference(
        *email_bigrams
    )
    tokens: list[Token] = []
    seen_keys = set()
    for word in (
        word for word in _MAYBE_CAPITALIZED.finditer(text) if word[0][0].isupper()
    ):
        start, lowercased = word.start(), word[0].lower()
        token = Token(*word.span(), lowercased, lowercased.rstrip("s"), ["word"])
        previous = (
            tokens[-1]
            if tokens and text[tokens[-1].end : start] in (" ", "-")
            else None
        )
        if word[0] in CUES["title"] or word[0] in CUES["naming"]:
            continue
        if start in cues:
            _add_evidence(token, f"after {cues[start]}")
        if previous and (previous.text, lowercased) in email_bigrams:
            _add_evidence(previous, "spells a mailbox")
            _add_evidence(token, "spells a mailbox")
        elif previous and previous.start in cues:
            _add_evidence(token, "second after cue")
        if (
            text[max(0, start - 2) : start].rstrip(" ")[-1:] in ".!?\n"
            and start not in cues
        ):
            token.features.append(_SENTENCE_START_FEATURE)
        if lowercased in vocabulary:
            token.features.append("also in lower case")
        if previous and token.key in seen_keys:
            previous.features.append("before a repeat")
        seen_keys.add(token.key)
        tokens.append(token)
    return tokens


def _add_evidence(token: Token, evidence: str) -> None:
    token.features.append(evidence)
    token.has_evidence = True


def _build_chain_edges(
    text: str, tokens: list[Token]
) -> Iterator[tuple[int, int, int, float]]:
    for index, (left, right) in enumerate(pairwise(tokens)):
        is_number = left.text.isdigit()
        if is_number != right.text.isdigit() or left.cover != right.cover:
            continue
        if is_number and max(len(left.text), len(right.text)) >= _WHOLE_NUMBER:
            continue
        gap = text[left.end : right.start]
        if gap == " ":
            yield index, index + 1, (
                AFTER_OPENER if _SENTENCE_START_FEATURE in left.features else SPACED
            ), 1.0
        elif gap == "-" or (is_number and gap in (".", ") ", ")", "")):
            yield index, index + 1, JOINED, 1.0


def _build_skip_edges(tokens: list[Token]) -> Iterator[tuple[int, int, int, float]]:
    """Yield skip edges between tokens that share a key, with at most one incoming edge per token.

    Each token is linked to the closest preceding token with evidence, falling back to the first one
    with evidence. If no mention of a word has evidence, each is linked to the previous mention.
    """
    indices_by_key = defaultdict(list)
    for index, token in enumerate(tokens):
        if token.key:
            indices_by_key[token.key].append(index)
    for indices in indices_by_key.values():
        source = next((index for index in indices if tokens[index].has_evidence), None)
        if source is None:
            if not tokens[indices[0]].text.isdigit():
                yield from (
                    (tail, head, BARE_REPEAT, 1.0) for tail, head in pairwise(indices)
                )
            continue
        pairs = []
        for index in indices:
            if index != source:
                pairs.append((source, index))
            if tokens[index].has_evidence:
                source = index
        out_degree = Counter(tail for tail, _ in pairs)
        for tail, head in pairs:
            kind = SAME_WORD if tokens[tail].text == tokens[head].text else SIMILAR_WORD
            yield tail, head, kind + tokens[head].text.isdigit(), min(
                1, _MAX_ECHOES / out_degree[tail]
            )
