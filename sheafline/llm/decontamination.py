"""Detect benchmark contamination in documents using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so every occurrence contains at
least one exact piece. An Aho-Corasick automaton finds these pieces, and Myers' bit-parallel
algorithm computes the edit distance around each hit. The search runs without shuffling documents,
and only the matches are materialized.
"""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    sort_array,
    to_json,
    transform,
    xxhash64,
)

from sheafline.llm import edit_distance
from sheafline.llm.frames import (
    wrap_in_struct,
    digest,
    sanitize_text,
    materialize,
    union_all,
)
from sheafline.llm.phrases import PhraseIndex, count_words
from sheafline.llm.texts import (
    CaseFolder,
    FoldedTexts,
    from_code_points,
    cuts,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from sheafline.operators.bounded import broadcast
from sheafline.operators.joins import Lookup
from sheafline.operators.ordering import with_running_total

ERROR_RATE = 0.1

# Shorter items must match exactly, since fuzzy matching would give false positives on clean text.
MIN_ITEM_CHARS = 20

# Partial matches with fewer words, such as "None of the above", are not evidence of contamination.
MIN_PART_WORDS = 8

# Maximum characters of benchmark text to index and broadcast at once.
BLOCK_CHARS = 1_000_000

# ``short_words`` is the word count of a short item, and 0 for all other matches.
_MATCHES_SCHEMA = "array<struct<item_id: bigint, distance: int, short_words: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "distance": pa.int32(), "short_words": pa.int32()}
    )
)
_HIT_BATCH_SIZE = 1 << 14

# Per piece: its item and end offset, followed by its segment's index, start offset and edit budget.
_PIECE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("item", "end", "stretch", "start", "edits")]
)


class PieceIndex:
    """Approximate-match index over the pieces of a block of benchmark items.

    Most hits on short pieces are false positives. To prune them cheaply, pieces are grouped into
    segments (the ``stretch`` field) that fit in a machine word. By the pigeonhole principle, every
    occurrence has a segment with fewer edits than pieces, so there are no false negatives (Navarro
    and Baeza-Yates 1999).
    """

    def __init__(
        self,
        ids: Sequence[int | None],
        items: FoldedTexts,
        error_rate: float,
        min_chars: int,
    ):
        trimmed = (
            items.codes[start + 1 : end - 1] for start, end in pairwise(items.bounds)
        )
        eligible_items = [
            pair for pair in zip(ids, trimmed) if len(pair[1]) >= max(1, min_chars)
        ]
        self._ids = [item_id for item_id, _ in eligible_items]
        self._texts = [from_code_points(codes) for _, codes in eligible_items]
        self._lengths = np.array([len(text) for text in self._texts], np.int64)
        self._budgets = (self._lengths * error_rate + 1e-9).astype(np.int64)
        postings, segments = defaultdict(list), []
        for item, text in enumerate(self._texts):
            for bounds in _stretches(len(text), self._budgets[item] + 1):
                segment_info = (len(segments), bounds[0], len(bounds) - 2)
                for start, end in pairwise(bounds):
                    postings[text[start:end]].append((item, end, *segment_info))
                segments.append(text[bounds[0] : bounds[-1]][: edit_distance.WORD_BITS])
        self._stretches = edit_distance.BitParallelMatcher(segments)
        self._pieces = np.array(
            [entry for entries in postings.values() for entry in entries], _PIECE_DTYPE
        )
        self._offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def search(self, docs: FoldedTexts) -> list[list[tuple[int | None, int]]]:
        """Return the id and minimum edit distance of each item within its budget, per document."""
        text = from_code_points(docs.codes)
        candidates = defaultdict(set)
        for pieces, ends in self._hits(text):
            for doc, item, start in self._plausible(docs, pieces, ends):
                candidates[doc, item].add(start)
        matches_by_doc = [[] for _ in docs.bounds[1:]]
        for (doc, item), starts in candidates.items():
            low, high, max_edits = (
                docs.bounds[doc],
                docs.bounds[doc + 1],
                self._budgets[item],
            )
            distance = min(
                edit_distance.within(
                    self._texts[item], text[max(low, start) : min(high, end)]
                )
                for start, end in _find_candidate_windows(
                    starts, self._lengths[item], max_edits
                )
            )
            if distance <= max_edits:
                matches_by_doc[doc].append((self._ids[item], distance))
        return matches_by_doc

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all exact piece hits and their end offsets in bounded batches."""
        if not self._texts:
            return
        hits = np.fromiter(
            self._automaton.iter(text), [("last", np.int64), ("word", np.int64)]
        )
        starts = self._offsets[hits["word"]]
        counts = self._offsets[hits["word"] + 1] - starts
        for batch in cuts(counts, _HIT_BATCH_SIZE, _HIT_BATCH_SIZE):
            pieces = self._pieces[concat_ranges(starts[batch], counts[batch])]
            yield pieces, np.repeat(hits["last"][batch] + 1, counts[batch])

    def _plausible(
        self, docs: FoldedTexts, pieces: np.ndarray, ends: np.ndarray
    ) -> list[list[int]]:
        """Return the document, item and estimated start of hits whose segment is within budget."""
        doc = np.searchsorted(docs.bounds, ends - 1, side="right") - 1
        item_start = ends - pieces["end"]
        distances = self._stretches.within(
            pieces["stretch"], docs.codes, item_start + pieces["start"], pieces["edits"]
        )
        hits = np.column_stack([doc, pieces["item"], item_start])
        return np.unique(hits[distances <= pieces["edits"]], axis=0).tolist()


class ShortLineIndex:
    """Index for finding consecutive runs of an item's lines that are too short to match alone.

    Lines must match exactly and in the item's order, but any lines between them may be missing.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, Sequence[str]]], min_chars: int
    ):
        self._ids = [item_id for item_id, _ in items]
        self._min_chars = min_chars
        self._places = defaultdict(list)
        for item, (_, lines) in enumerate(items):
            for line_no, line in enumerate(lines):
                self._places[line].append((item, line_no))
        self._words = {line: count_words(line) for line in self._places}
        self._lines = PhraseIndex(self._places)

    def search(self, text: str) -> set[int | None]:
        """Return the ids of items with a long enough run of lines in the normalized text."""
        hits = self._lines.hits(text)
        matched_ids, runs = set(), defaultdict(list)
        if self._most_words(hits) < MIN_PART_WORDS:
            return matched_ids
        for start, end, line in hits:
            for item, line_no in self._places[line]:
                prev_sizes = (
                    size for last, size in runs.get((item, start), ()) if last < line_no
                )
                num_words, num_chars = max(prev_sizes, default=(0, -1))
                size = num_words + self._words[line], num_chars + 1 + len(line)
                runs[item, end].append((line_no, size))
                if _is_distinctive(*size, self._min_chars):
                    matched_ids.add(self._ids[item])
        return matched_ids

    def _most_words(self, hits: Sequence[tuple[int, int, str]]) -> int:
        """Return the word count of the longest run of lines from any items, a cheap upper bound."""
        counts = {}
        for start, end, line in hits:
            counts[end] = max(
                counts.get(end, 0), counts.get(start, 0) + self._words[line]
            )
        return max(counts.values(), default=0)


class BenchmarkIndex:
    """Combines the approximate-match, short-line and short-item indexes for a block of items."""

    def __init__(
        self,
        items: pa.Table,
        case_folder: CaseFolder,
        error_rate: float,
        min_chars: int,
        by_line: bool,
    ):
        ids, texts, short_lines = [], [], []
        for item_id, text in zip(
            items["item_id"].to_pylist(), items["text"].to_pylist()
        ):
            lines = _lines(text, case_folder) if by_line else []
            long_lines = {
                line
                for line in lines
                if _is_distinctive(count_words(line), len(line), min_chars)
            }
            ids += [item_id] * (1 + len(long_lines))
            texts += [text, *sorted(long_lines)]
            short_lines.append(
                (item_id, [line for line in lines if line not in long_lines])
            )
        folded = case_folder.fold(pa.array(texts))
        self._pieces = PieceIndex(ids, folded, error_rate, min_chars)
        self._short_lines = ShortLineIndex(short_lines, min_chars)
        self._short_matches = defaultdict(list)
        for item_id, text in zip(ids, folded.texts()):
            if 0 < len(text) < min_chars:
                self._short_matches[text].append((item_id, 0, count_words(text)))
        self._short_items = PhraseIndex(self._short_matches)
        self.inconclusive = sum(
            len(text) < max(1, min_chars) and count_words(text) <= 1
            for text in folded.texts()
        )

    def search(self, docs: FoldedTexts) -> list[list[tuple[int | None, int, int]]]:
        """Return all ``(item_id, distance, short_words)`` matches for each document."""
        results = [
            [(*match, 0) for match in matches] for matches in self._pieces.search(docs)
        ]
        for matches, text in zip(results, docs.texts()):
            matches += [(item_id, 0, 0) for item_id in self._short_lines.search(text)]
            for item in {item for *_, item in self._short_items.hits(text)}:
                matches += self._short_matches[item]
        return results


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
    by_line: bool = False,
) -> DataFrame:
    """Find approximate matches of benchmark items ``(item_id, text)`` in each document's ``text``.

    Both sides are normalized to lowercase words separated by single spaces. An item of ``n``
    normalized characters matches if it is within ``floor(error_rate * n)`` insertions, deletions
    and substitutions of a substring of the document. The corpus is scanned once per ``block_chars``
    of benchmark text.

    Use ``by_line`` for documents that may have had lines removed. Each item line with at least
    ``MIN_PART_WORDS`` words and ``min_chars`` characters is then matched separately and reported
    with the item's id and its own distance. Shorter lines match only as a consecutive run of exact
    matches that reaches the same size.

    Returns one row per input row, with the struct ``row`` holding all input columns regardless of
    name, and ``matches``, the sorted distinct ``(item_id, distance)`` pairs. Items shorter than
    ``min_chars`` must match exactly on word boundaries and are reported in ``short_matches`` as
    ``(item_id, words)``. Documents and items that are null or have no words never match; a null
    item id is reported as null. Duplicate rows get identical results, and empty input produces
    empty output.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and under 0.5")
    case_folder = CaseFolder()
    text_hash = digest(sanitize_text("text"))
    pass_dfs, index = [], None
    for items in _iter_item_blocks(benchmark, block_chars):
        if index is not None:
            # Materialize the previous pass so that executors hold only one index at a time.
            match = explode(_find_matches("text", index)).alias("match")
            pass_dfs.append(
                materialize(docs.select(text_hash.alias("digest"), match).distinct())
            )
            index.destroy()
        block = BenchmarkIndex(items, case_folder, error_rate, min_chars, by_line)
        if block.inconclusive:
            warnings.warn(
                f"{block.inconclusive} benchmark items are one short word at most, "
                "and make no document count as contaminated",
                stacklevel=2,
            )
        index = broadcast(docs.sparkSession, block)
    df = _with_earlier_matches(wrap_in_struct(docs, digest=text_hash), pass_dfs)
    all_matches = sort_array(array_union("earlier", _find_matches("row.text", index)))
    long_matches = F.filter("found", lambda match: match["short_words"] == 0)
    short_matches = F.filter("found", lambda match: match["short_words"] > 0)
    short_matches = transform(short_matches, lambda match: match.dropFields("distance"))
    return df.select("row", all_matches.alias("found")).select(
        "row",
        transform(long_matches, lambda match: match.dropFields("short_words")).alias(
            "matches"
        ),
        short_matches.cast("array<struct<item_id: bigint, words: int>>").alias(
            "short_matches"
        ),
    )


def is_contaminated() -> Column:
    """Check whether ``find_benchmark_items`` matched more than a short word such as "yes"."""
    return (F.size("matches") > 0) | exists(
        "short_matches", lambda match: match["words"] > 1
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``is_contaminated`` and return the rest unchanged."""
    matches_df = find_benchmark_items(docs, benchmark, **options)
    return matches_df.filter(~is_contaminated()).select("row.*")


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks that exceed ``block_chars`` by at most one item."""
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter("text != ''")
        .distinct()
    )
    items = items.withColumn("chars", F.length("text"))
    total_chars = items.agg(F.sum("chars")).first()[0] or 0
    if total_chars <= block_chars:
        yield items.toArrow()
        return
    items = materialize(
        with_running_total(items, ["item_id", "text"], "chars", "before")
    )
    for start in range(0, total_chars, block_chars):
        yield items.filter(
            col("before").between(start, start + block_chars - 1)
        ).toArrow()


def _with_earlier_matches(df: DataFrame, pass_dfs: Sequence[DataFrame]) -> DataFrame:
    """Add an ``earlier`` column with the matches from completed passes, joined on ``digest``."""
    empty_matches = array().cast(_MATCHES_SCHEMA)
    if not pass_dfs:
        return df.withColumn("earlier", empty_matches)
    matches_df = (
        union_all(pass_dfs).groupBy("digest").agg(collect_set("match").alias("earlier"))
    )
    df = df.withColumn("copy", xxhash64(to_json("row")))
    df = Lookup.measured(matches_df).join(df, ["digest"], "copy", "left")
    return df.withColumn("earlier", coalesce("earlier", empty_matches))


def _find_matches(text_col: str, index: Broadcast) -> Column:
    def create_matcher():
        case_folder = CaseFolder()
        return lambda texts: pa.array(
            index.value.search(case_folder.fold(texts)), _MATCHES_ARROW_TYPE
        )

    return apply_text_udf(col(text_col), _MATCHES_SCHEMA, create_matcher)


def _lines(text: str, case_folder: CaseFolder) -> list[str]:
    """Return an item's non-empty normalized lines, or an empty list if there are fewer than two."""
    lines = [
        line for line in case_folder.fold(pa.array(text.split("\n"))).texts() if line
    ]
    return lines if len(lines) > 1 else []


def _is_distinctive(num_words: int, num_chars: int, min_chars: int) -> bool:
    """Check whether part of an item is long enough to rule out a coincidental match."""
    return num_words >= MIN_PART_WORDS and num_chars >= min_chars


def _stretches(length: int, num_pieces: int) -> list[list[int]]:
    """Return the boundary offsets of an item's pieces, grouped by segment."""
    bounds = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    max_pieces_per_segment = max(
        1, edit_distance.WORD_BITS // math.ceil(length / num_pieces)
    )
    num_segments = math.ceil(num_pieces / max_pieces_per_segment)
    segment_starts = [
        num_pieces * segment // num_segments for segment in range(num_segments + 1)
    ]
    return [bounds[start : end + 1] for start, end in pairwise(segment_starts)]


def _find_candidate_windows(
    starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the search windows around an item's candidate start offsets, merging overlaps."""
    windows: list[list[int]] = []
    for start in sorted(starts):
        if not windows or start - max_edits > windows[-1][1]:
            windows.append([start - max_edits, 0])
        windows[-1][1] = start + length + max_edits
    return windows
