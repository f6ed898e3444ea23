"""Distributed exact top-k search over sharded candidate vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from sheafline.llm.frames import materialize, union_all
from sheafline.llm.vector_search.kd_tree import LOWEST, KdTree, TopKResults
from sheafline.operators import bounded
from sheafline.operators.ordering import top_per_group

# Target number of vector components per task, applied separately to candidates and queries.
SHARD_VALUES = 2_000_000
LEAF_ROWS = 256

_QUERIES_AT_ONCE = 1_024
_QUERY_KEYS = ["query_id", "variant"]
_RESULT_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_values: int = SHARD_VALUES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, breaking ties by smallest id.

    Both inputs have ``vec_id`` and an integer ``vector``. Each query searches its home shard first,
    then uses the k-th score as a pruning threshold in the remaining shards. Returns ``query_id``,
    1-based ``rank``, ``vec_id`` and ``score``. With fewer than ``k`` candidates, all are returned.

    Rows with a null id or vector are dropped, and a query never matches its own id. Shorter vectors
    are zero-padded. Queries are deduplicated but candidates are not, and different vectors that
    share an id are ranked separately. Other columns are ignored, and an empty input produces an
    empty result.
    """
    queries = materialize(_filter_valid_vectors(queries).distinct())
    # Shard by row position to avoid skew from duplicates; materialize to keep assignments stable.
    candidates = materialize(
        _filter_valid_vectors(candidates).withColumn(
            "shard", monotonically_increasing_id()
        )
    )
    n_rows, dim = candidates.agg(count("*"), F.max(size("vector"))).first()
    dim = max(1, dim or 0)
    rows_per_task = max(1, shard_values // dim)
    n_shards = max(
        bounded.task_count(queries.sparkSession, n_rows),
        math.ceil(n_rows / rows_per_task),
    )
    n_blocks = max(1, math.ceil(queries.count() / rows_per_task))
    candidates = candidates.withColumn("shard", pmod(xxhash64("shard"), lit(n_shards)))
    queries = queries.select(
        col("vec_id").alias("query_id"),
        xxhash64("vector").alias("variant"),
        pmod(xxhash64("vec_id", "vector"), lit(n_shards)).alias("home"),
        "vector",
    )

    def search_shards(routed_queries: DataFrame, n_blocks: int) -> DataFrame:
        routed_queries = routed_queries.withColumn(
            "block", pmod(F.hash(*_QUERY_KEYS), lit(n_blocks))
        )
        replicas = candidates.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        task_id = expr(f"int((shard * {n_blocks} + block) % {2**31})")
        combined = union_all([replicas, routed_queries]).withColumn("task", task_id)
        grouped = bounded.group_by_task(combined, n_shards * n_blocks, "shard", "block")
        return grouped.applyInArrow(
            lambda group: _search_shard(group, k, dim, leaf_rows), _RESULT_SCHEMA
        )

    null_threshold = {
        "floor": lit(None).cast("bigint"),
        "floor_id": lit(None).cast("bigint"),
    }
    home_queries = queries.withColumns({"shard": col("home"), **null_threshold})
    matches = materialize(search_shards(home_queries, math.ceil(n_blocks / n_shards)))
    if n_shards > 1:
        kth_matches = _select_top_k(matches, k).filter(col("rank") == k)
        thresholds = kth_matches.selectExpr(
            *_QUERY_KEYS, "score AS floor", "vec_id AS floor_id"
        )
        all_shards = explode(sequence(lit(0), lit(n_shards - 1)))
        fanout_queries = queries.join(thresholds, _QUERY_KEYS, "left").withColumn(
            "shard", all_shards
        )
        matches = matches.union(
            search_shards(fanout_queries.filter("shard != home"), n_blocks)
        )
    return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.dropna()


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, _QUERY_KEYS, [desc("score"), "vec_id"], k, "rank")


def _search_shard(group: pa.Table, k: int, dim: int, leaf_rows: int) -> pa.Table:
    """Build a KD-tree from the candidates in a (shard, block) group and run the group's queries."""
    is_query = pc.is_valid(group["query_id"])
    queries = group.filter(is_query)
    shard = group.filter(pc.invert(is_query))
    matches = [np.zeros((4, 0), np.int64)]
    if len(queries) and len(shard):
        tree = KdTree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_rows
        )
        for batch in queries.combine_chunks().to_batches(_QUERIES_AT_ONCE):
            ids = batch["query_id"].to_numpy()
            variants = batch["variant"].to_numpy()
            thresholds = batch["floor"].fill_null(LOWEST).to_numpy()
            top_k = TopKResults(
                k, thresholds, batch["floor_id"].fill_null(~LOWEST).to_numpy()
            )
            tree.search(ids, _to_matrix(batch["vector"], dim), top_k)
            slots = rows, _ = np.nonzero(top_k.filled)
            matches.append(
                [ids[rows], variants[rows], top_k.ids[slots], top_k.scores[slots]]
            )
    return pa.table(list(np.hstack(matches)), [*_QUERY_KEYS, "vec_id", "score"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` columns. Extra ones would only be multiplied by 0."""
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(max(dim, lengths.max())) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix[:, :dim]
