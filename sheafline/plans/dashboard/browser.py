"""Search and pagination for the record browser.

A page is a range of ranks among a search's matches. Its boundaries are computed as order
statistics, so even deep pagination over billions of matches needs no sort.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    lower,
    sort_array,
)

from sheafline.columns import RECORD_ID, VALUE_COLUMNS
from sheafline.functions.text import is_valid_pattern, strip
from sheafline.operators.bounded import collect_bounded, create_local_dataframe
from sheafline.operators.cleaning import missing_count
from sheafline.operators.groups import MAX_CONDITIONS, tag_matches
from sheafline.operators.ordering import with_row_number
from sheafline.operators.quantiles import OrderStatistics, order_statistics
from sheafline.plans.records import tidy_records
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import cached, materialize, scratch_table
from sheafline.sources.tables import read_table

DEFAULT_PAGE_SIZE = 20


class SearchRequest(NamedTuple):
    """A page request, with its defaults filled in and its pattern stripped and lower-cased."""

    search_id: int
    pattern: str
    row_filter: str | None
    page_no: int
    page_size: int

    def problem(self, spark: SparkSession) -> str | None:
        """Return a validation error message, or None if the request is valid."""
        if min(self.page_no, self.page_size) < 1:
            return "page number and page size must be at least 1"
        return None if is_valid_pattern(spark, self.pattern) else "invalid pattern"

    def matches(self, literally: bool = False) -> Column:
        """Build the search predicate over the ``gaps`` and ``names`` columns.

        The pattern is a regular expression, or a plain substring if ``literally`` is set.
        """
        filter_sql = {"cleaned": "gaps = 0", "missing": "gaps > 0"}.get(
            self.row_filter, "true"
        )
        if not self.pattern:
            return expr(filter_sql)
        if literally:
            return expr(filter_sql) & col("names").contains(self.pattern)
        return expr(filter_sql) & col("names").rlike(f"(?U){self.pattern}")

    def page_ranks(self, total: int) -> list[int]:
        """Return the ranks of the page's first and last match, or [] if it is out of range."""
        offset = (self.page_no - 1) * self.page_size
        return (
            [offset, min(total, offset + self.page_size) - 1] if offset < total else []
        )


def browse_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the match count and the record ids on the requested page for each search.

    Writes the page records as JSON to ``pages``, and searches with an invalid pattern or page to
    ``rejected_searches.json``.
    """
    searches, rejected = [], []
    for search in _load_searches(spark, data_dir):
        if error := search.problem(spark):
            rejected.append({"search_id": search.search_id, "reason": error})
        else:
            searches.append(search)
    records = _with_search_columns(tidy_records(spark, data_dir))
    page_stats = _locate_pages(records, searches)
    pages = materialize(_page_records(records, page_stats))
    outputs = OutputStore(spark, output_dir)
    outputs.json_lines("pages", pages)
    outputs.report("rejected_searches", {"searches": rejected})

    totals = create_local_dataframe(
        spark,
        [
            (s.search_id, s.page_no, s.page_size, stats.count)
            for s, stats in page_stats.items()
        ],
        "search_id bigint, page_no int, page_size int, total bigint",
    ).selectExpr("*", "greatest(1, ceil(total / page_size)) AS total_pages")
    grouped = totals.join(pages, "search_id", "left").groupBy(*totals.columns)
    return grouped.agg(sort_array(collect_list(RECORD_ID)).alias("record_ids"))


def literal_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and number all records that contain each search's text as a literal substring."""
    conditions = {
        s.search_id: s.matches(literally=True) for s in _load_searches(spark, data_dir)
    }
    tagged = tag_matches(
        _with_search_columns(tidy_records(spark, data_dir)), conditions, "search_id"
    )
    matches = scratch_table(tagged.select("search_id", RECORD_ID))
    totals = sorted(matches.groupBy("search_id").count().collect())
    offsets = itertools.accumulate((total for _, total in totals), initial=0)
    counts = [(*row, offset) for row, offset in zip(totals, offsets)]
    counts = create_local_dataframe(
        spark, counts, "search_id bigint, total bigint, earlier bigint"
    )
    # Number the matches globally to avoid skew when a single search matches every record.
    numbered = with_row_number(matches, matches.columns, "position", start=1)
    return numbered.join(broadcast(counts), "search_id").selectExpr(
        *matches.columns, "position - earlier AS place", "total"
    )


def _with_search_columns(records: DataFrame) -> DataFrame:
    text_columns = (coalesce(name, lit("")) for name in ("crop", "state", "season"))
    return records.withColumns(
        {
            "gaps": missing_count(records, VALUE_COLUMNS),
            "names": lower(concat_ws(" ", *text_columns)),
        }
    )


def _page_records(
    records: DataFrame, page_stats: dict[SearchRequest, OrderStatistics]
) -> DataFrame:
    """Return the records on each search's page, filtering by id range to enable data skipping."""
    page_conditions, in_any_range = {}, lit(False)
    for search, stats in page_stats.items():
        if boundary_ids := stats.at_rank.values():
            in_range = col(RECORD_ID).between(min(boundary_ids), max(boundary_ids))
            page_conditions[search.search_id] = in_range & search.matches()
            in_any_range |= in_range
    tagged = tag_matches(records.filter(in_any_range), page_conditions, "search_id")
    return tagged.select("search_id", RECORD_ID, *VALUE_COLUMNS)


def _load_searches(spark: SparkSession, data_dir: str) -> list[SearchRequest]:
    requests = read_table(spark, data_dir, "record_searches").select(
        "search_id",
        coalesce(lower(strip("search_text")), lit("")),
        strip("row_filter"),
        coalesce("page_no", lit(1)),
        coalesce("page_size", lit(DEFAULT_PAGE_SIZE)),
    )
    return [
        SearchRequest(*row)
        for row in collect_bounded(requests, MAX_CONDITIONS, "searches")
    ]


def _locate_pages(
    records: DataFrame, searches: list[SearchRequest]
) -> dict[SearchRequest, OrderStatistics]:
    """Return each search's match count and the first and last record id of its page."""
    if not searches:
        return {}
    by_name = {f"search_{position}": search for position, search in enumerate(searches)}
    flags = records.select(
        RECORD_ID, *(s.matches().alias(name) for name, s in by_name.items())
    )
    with cached(flags):
        ids = flags.selectExpr(
            *(f"if({name}, {RECORD_ID}, NULL) AS {name}" for name in by_name)
        )
        stats = order_statistics(
            ids, list(by_name), lambda name, n: by_name[name].page_ranks(n)
        )
    return {search: stats[name] for name, search in by_name.items()}
