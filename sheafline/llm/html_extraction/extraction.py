"""Main text extraction for a DataFrame of web pages."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheafline.llm.html_extraction.blocks import Block, parse_html
from sheafline.llm.html_extraction.classifier import (
    SAMPLE_PAGES,
    encode_feature_bits,
    fit_block_log_odds,
)
from sheafline.llm.html_extraction.evidence import compute_markup_log_odds
from sheafline.llm.html_extraction.min_cut import solve_min_cut
from sheafline.llm.texts import apply_text_udf

# Scale log-odds to integer capacities so that the flow computation is exact.
_CAPACITY_SCALE = 100
_ADJACENT_PENALTY = 140
_SIBLING_PENALTY = 60


def extract_main_text(
    pages_df: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> DataFrame:
    """Extract the article from each row's full ``html`` into ``text``, replacing it if present.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and
    reader comments are removed. Character references are decoded, whitespace within a block is
    collapsed, and blocks are separated by a blank line. Null or empty HTML, or a page without an
    article, produces an empty string. A block is dropped if both labels have equal cost. Other
    columns pass through, duplicate rows get identical text, and empty input returns no rows.
    """
    log_odds_by_bits = fit_block_log_odds(pages_df, sample_pages)

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page or "", log_odds_by_bits)
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", apply_text_udf(col("html"), "string", lambda: extract_batch)
    )


def extract_page_text(page: str, log_odds_by_bits: Sequence[float]) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    elements, blocks = parse_html(page)
    terminal_capacities = [
        round(
            _CAPACITY_SCALE
            * (markup_log_odds + log_odds_by_bits[encode_feature_bits(block)])
        )
        for block, markup_log_odds in zip(
            blocks, compute_markup_log_odds(elements, blocks)
        )
    ]
    content_mask = solve_min_cut(terminal_capacities, _build_smoothness_edges(blocks))
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges weighted by the penalty for labelling two blocks differently.

    Consecutive blocks get a higher penalty the closer they are in the DOM tree. Siblings with
    the same tag are also connected, even when separated by another block such as an ad.
    """
    last_sibling = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, _ADJACENT_PENALTY >> max(0, block.distance - 2)
        sibling_key = block.element.parent, block.element.tag
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, _SIBLING_PENALTY
        last_sibling[sibling_key] = index
