"""Secret scanning agrees with reference regexes and scans each blob once per rule version.

All credentials here are fake test data.
"""

import hashlib
import re
from collections import Counter
from dataclasses import replace

from sheafline.llm import jobs
from sheafline.llm.secret_scan import BASE_RULES, BlobLedger, find_secrets
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import make_documents_df, read_sample_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_matches_reference_regexes(spark, small_tables):
    findings = {
        row.doc_id: row for row in jobs.secret_findings(spark, small_tables).collect()
    }
    for doc in read_sample_rows(small_tables, "documents"):
        spans, row = reference_spans(doc["text"]), findings[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.spans == serialized
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == list(
            map(serialized.count, REFERENCE_RULES)
        )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "🙂 é API_KEY' : '0123456789abcdef' 🙂 "
        + "AKIA"
        + "X" * 14
        + " "
        + "AKIA"
        + "X" * 13,
        "token=secret :abcdefghijklmnop passwd=short Secret=twelve_chars ſecret=twelve_chars",
        "f" * 15 + " " + "e" * 200_000,
        "00112233445566778 " * 20_000,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (2, texts[3]), (None, texts[2])]
    findings = find_secrets(
        make_documents_df(spark, rows), ["doc_id", "blob"]
    ).collect()
    assert Counter(
        (row.version.doc_id, *map(tuple, row.spans)) for row in findings
    ) == Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)


def test_detects_known_token_formats(spark):
    text = "ghp_" + "Z" * 36 + " at https://user:made-up@example.org"
    (row,) = find_secrets(make_documents_df(spark, [(1, text)]), ["doc_id"]).collect()
    assert row.spans == [("github_token", 0, 40), ("url_password", 52, 64)]


def test_empty_input_produces_empty_output(spark):
    assert find_secrets(make_documents_df(spark, []), ["doc_id"]).isEmpty()


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(history, rules) -> tuple[dict, int]:
        ledger = BlobLedger(spark, str(tmp_path))
        versions_df = create_local_dataframe(
            spark, history, "path string, revision int, text string"
        )
        findings = ledger.scan(versions_df, ["path", "revision"], rules).collect()
        pair_count = sum(len(entry.rules) for entry in ledger.entries().collect())
        return {tuple(row.version): len(row.spans) for row in findings}, pair_count

    history = [
        ("a", 1, "token=made-up-value"),
        ("a", 2, "token=short"),
        ("b", 1, "token=short"),
    ]
    assert scan(history, BASE_RULES) == ({("a", 1): 1, ("a", 2): 0, ("b", 1): 0}, 6)
    history += [("moved", 7, "token=made-up-value"), ("b", 2, "new text")]
    span_counts, pair_count = scan(history, BASE_RULES)
    assert (span_counts["moved", 7], pair_count) == (1, 9)
    stricter_rules = (replace(BASE_RULES[0], min_chars=5), *BASE_RULES[1:])
    span_counts, pair_count = scan(history, stricter_rules)
    assert (sum(span_counts.values()), pair_count) == (4, 12)
    assert scan(history, stricter_rules) == (span_counts, 12)

    lookup_df = create_local_dataframe(
        spark, [(hashlib.sha256(b"new text").digest(),)] * 2, "blob binary"
    )
    entries = BlobLedger(spark, str(tmp_path)).entries_of(lookup_df).collect()
    assert sorted(len(entry.rules) for entry in entries) == [1, 3]
