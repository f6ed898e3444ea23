"""Logistic regression block classifier using shallow text features (Kohlschuetter et al. 2010).

The classifier handles pages without informative markup. It is weakly supervised by pages that have
such markup: blocks that the markup clearly identifies provide the training labels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from sheafline.llm.html_extraction import evidence
from sheafline.llm.html_extraction.blocks import HEADING_TAGS, Block, parse_html

# Maximum number of distinct training pages, sampled by hash.
SAMPLE_PAGES = 500

# Prior weight of each feature, in bit order.
_PRIOR = {
    "always": 0.0,
    "some links": -1.0,
    "mostly links": -2.0,
    "up to 3 words": -0.5,
    "up to 10 words": -0.5,
    "over 25 words": 1.5,
    "ends a sentence": 0.5,
    "paragraph": 1.0,
    "heading": 1.0,
    "copyright sign": -3.0,
}
_PRIOR_STRENGTH = 50.0
_NEWTON_TOLERANCE = 1e-6

# Clip the log-odds so that text features alone never outweigh clear markup.
_MAX_LOG_ODDS = 3.0


def encode_feature_bits(block: Block) -> int:
    """Encode the block's features as an integer bitmask."""
    word_count = block.text.count(" ") + 1
    tag = block.element.tag
    return (
        1
        | (block.link_share > 0.3) << 1
        | (block.link_share > 0.75) << 2
        | (word_count <= 3) << 3
        | (word_count <= 10) << 4
        | (word_count > 25) << 5
        | (block.text[-1] in ".!?。") << 6
        | (tag in ("p", "blockquote", "pre")) << 7
        | (tag in HEADING_TAGS) << 8
        | ("©" in block.text) << 9
    )


def fit_block_log_odds(
    pages_df: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> list[float]:
    """Train on ``html`` and return the content log-odds for every ``encode_feature_bits`` value."""
    hashed_df = pages_df.select("html", xxhash64("html").alias("draw")).dropna()
    lowest_hashes_df = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(sample_pages)
    )
    sample_df = hashed_df.filter(
        col("draw") <= lowest_hashes_df.agg(F.max("draw")).first()[0]
    ).distinct()
    labelled_df = sample_df.mapInArrow(_label_blocks, "bits bigint, is_content bigint")
    counts = np.zeros((2, 1 << len(_PRIOR)))
    for bits, is_content, count in (
        labelled_df.groupBy("bits", "is_content").count().collect()
    ):
        counts[is_content, bits] = count
    return fit_log_odds_from_counts(counts)


def fit_log_odds_from_counts(counts: np.ndarray | None = None) -> list[float]:
    """Fit log-odds to boilerplate and content counts per bitmask, or use the prior without counts."""
    features = np.arange(1 << len(_PRIOR))[:, None] >> np.arange(len(_PRIOR)) & 1
    weights = prior = np.array(list(_PRIOR.values()))
    if counts is not None:
        # A fixed bound on the Hessian guarantees that every step improves the fit (Boehning 1992).
        block_counts = counts.sum(axis=0)
        hessian_bound = (
            features.T * block_counts @ features / 4
            + _PRIOR_STRENGTH * np.eye(len(prior))
        )
        inverse_hessian = np.linalg.inv(hessian_bound)
        step = np.inf
        while np.abs(step).max() > _NEWTON_TOLERANCE:
            residuals = counts[1] - block_counts / (1 + np.exp(-features @ weights))
            step = inverse_hessian @ (
                residuals @ features - _PRIOR_STRENGTH * (weights - prior)
            )
            weights = weights + step
    return np.clip(features @ weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS).tolist()


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for page in batch["html"]:
            elements, blocks = parse_html(page.as_py())
            for block, log_odds in zip(
                blocks, evidence.compute_markup_log_odds(elements, blocks)
            ):
                if (
                    not evidence.OUTSIDE_ARTICLE_LOG_ODDS
                    < log_odds
                    < evidence.IN_ARTICLE_LOG_ODDS
                ):
                    examples.append((encode_feature_bits(block), log_odds > 0))
        columns = np.array(examples, np.int64).reshape(-1, 2).T
        yield pa.record_batch(list(columns), ["bits", "is_content"])
