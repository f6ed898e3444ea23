"""Scan every version of every file for credentials, using only Spark SQL functions.

File versions are content-addressed by SHA-256. A ledger records the rule versions and findings for
each blob, so duplicates and old versions are never rescanned with unchanged rules. The ledger
stores only offsets, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sheafline.llm.frames import sanitize_text, salted_join, materialize
from sheafline.sources.storage import list_committed_tables, create_scratch_folder

_FINDINGS_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects a kind of secret as the leftmost, non-overlapping matches of a Java regex.

    The full match is reported if its capture ``group`` has at least ``min_chars`` characters.
    ``keyword`` is a substring of every match, used as a prefilter to skip the regex on most blobs.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Rules for generic secret formats.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        "-----BEGIN ",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", "eyJ"),
    SecretRule("url_password", r"(?<=://)[^\s:@/]++:[^\s@/]++(?=@)", "://"),
)


class BlobLedger:
    """A record of scanned blobs, persisted in a folder across Spark sessions.

    Each scan appends a table with one row per blob, holding the applied rule versions and their
    findings. Only committed tables are read, so an interrupted scan can simply be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        """Return all ledger rows, with columns ``blob``, ``rules`` and ``findings``."""
        paths = [
            f"{self._folder}/{name}"
            for name in list_committed_tables(self._spark, self._folder)
        ]
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Incrementally scan each version's ``text``, update the ledger and return the findings.

        ``keys`` are the columns that identify a version, such as path and revision. Returns one row
        per input row with ``version`` (a struct of the keys), ``blob`` and ``spans``: an array of
        ``(kind, start, end)`` in code points, end exclusive, sorted by start and then rule order.
        Null text is treated as empty and has no spans. Null and duplicate keys are reported
        normally, other columns are ignored, and empty input gives empty output.
        """
        contents = versions.select(
            struct(*keys).alias("version"), sanitize_text("text").alias("text")
        )
        contents = contents.withColumns(
            {"blob": unhex(sha2("text", 256)), "carrier": xxhash64("version")}
        )
        blob_refs = materialize(contents.drop("text"))
        pending = materialize(self._pending(blob_refs, rules))
        if not pending.isEmpty():
            # Scan one version per blob. Joining on carrier too avoids skew from duplicated blobs.
            blobs = contents.join(pending.hint("shuffle_hash"), ["blob", "carrier"])
            entries = pending.drop("carrier").join(
                _scan_blobs(blobs, rules), "blob", "left"
            )
            entries.write.parquet(f"{self._folder}/scan_{uuid.uuid4().hex}")
        results = salted_join(
            blob_refs, self._spans(blob_refs, rules), "blob", "carrier", "left"
        )
        return results.select(
            "version", "blob", coalesce("spans", array()).alias("spans")
        )

    def entries_of(self, blobs: DataFrame) -> DataFrame:
        """Return the ledger rows for each given ``blob``. Small lookups avoid a shuffle."""
        return self.entries().join(blobs.select("blob").distinct(), "blob", "left_semi")

    def _pending(self, blob_refs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that need scanning, each with the rule versions not yet applied to it."""
        blobs = blob_refs.groupBy("blob").agg(F.min("carrier").alias("carrier"))
        entries = self.entries_of(blob_refs)
        scanned = entries.groupBy("blob").agg(
            flatten(collect_list("rules")).alias("done")
        )
        missing = array_except(_get_rule_versions(rules), coalesce("done", array()))
        pending = blobs.join(scanned, "blob", "left").select(
            "blob", "carrier", missing.alias("rules")
        )
        return pending.filter(size("rules") > 0)

    def _spans(self, blob_refs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the spans found by the current rule versions, for each blob that has any."""
        findings = self.entries_of(blob_refs).select("blob", inline("findings"))
        rule_position = array_position(_get_rule_versions(rules), col("rule")).cast(
            "int"
        )
        current_findings = findings.withColumn("place", rule_position).filter(
            "place > 0"
        )
        kinds = lit([rule.kind for rule in rules])
        spans = transform(
            sort_array(collect_set(struct("start", "place", "end"))),
            lambda span: struct(
                element_at(kinds, span["place"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return current_findings.groupBy("blob").agg(spans.alias("spans"))


def find_secrets(
    versions: DataFrame,
    keys: Sequence[str],
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Run ``BlobLedger.scan`` with a new, temporary ledger."""
    spark = versions.sparkSession
    return BlobLedger(spark, create_scratch_folder(spark)).scan(versions, keys, rules)


def _get_rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run each blob's pending rules.

    Spark SQL has no function that returns all match offsets, so they are computed as a running sum
    of match and gap lengths. This takes linear time regardless of the number of matches.
    """
    by_rule = blobs.select("blob", inline(array(*map(_compute_match_lengths, rules))))
    exploded_lengths = posexplode("lengths").alias("number", "chars")
    # Deduplicate, since the version chosen for a blob may appear in several input rows.
    matches = by_rule.select("blob", "rule", "min_chars", exploded_lengths).distinct()
    window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(expr("chars.gap + chars.whole")).over(window)
    )
    finding = struct("rule", (col("end") - col("chars.whole")).alias("start"), "end")
    valid_matches = with_offsets.filter("chars.tested >= min_chars")
    return valid_matches.groupBy("blob").agg(collect_list(finding).alias("findings"))


def _compute_match_lengths(rule: SecretRule) -> Column:
    """Compute the lengths of the preceding gap, full match and capture group for each match."""
    pattern = lit(rule.pattern)
    parts = {
        "gap": split("text", pattern),
        "whole": regexp_extract_all("text", pattern, 0),
        "tested": regexp_extract_all("text", pattern, rule.group),
    }
    lengths = (transform(part, length).alias(name) for name, part in parts.items())
    should_scan = array_contains("rules", rule.version) & col("text").contains(
        rule.keyword
    )
    return struct(
        lit(rule.version).alias("rule"),
        lit(rule.min_chars).alias("min_chars"),
        when(should_scan & rlike("text", pattern), arrays_zip(*lengths)).alias(
            "lengths"
        ),
    )
