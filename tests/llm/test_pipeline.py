"""The result of each pipeline stage propagates to the packed output."""

import corpus_pipeline
from sheafline.llm.frames import materialize
from sheafline.llm.tables import SCHEMAS
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import generate_text, with_conflicting_columns

QUESTION = generate_text(100, 30)
NOTICE = "a notice on every page"


def write_input_table(spark, data_dir, name: str, rows) -> str:
    create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
        f"{data_dir}/{name}.parquet"
    )
    return str(data_dir)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    texts = [
        (0, None),
        (1, ""),
        (2, "12345 !!!"),
        (3, f"{generate_text(3, 200)}\n{NOTICE}"),
        (4, f"{NOTICE}\n{generate_text(4, 200)}"),
        (5, f"{generate_text(3, 200)} reposted"),
        (6, f"{generate_text(6, 50)} {QUESTION.upper()}"),
        (7, generate_text(7, 50_000)),
        *[(8, generate_text(8, 20))] * 2,
        (None, generate_text(9, 20)),
    ]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None) for doc_id, text in texts
    ]
    docs_df = input_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["documents"])
    )
    data_dir = write_input_table(spark, tmp_path, "benchmark", [(1, QUESTION)])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = docs_df.orderBy("doc_id").collect()
    ids = {name: [row.doc_id for row in rows] for name, rows in stage_outputs.items()}
    assert ids["language_id"] == ids["line_dedup"] == [None, 3, 4, 5, 6, 7, 8, 8]
    assert stage_outputs["line_dedup"][2][1:5] == (
        generate_text(4, 200),
        "en",
        None,
        len(generate_text(4, 200)),
    )
    assert ids["near_dedup"] == [None, 3, 4, 6, 7, 8]
    assert (
        ids["decontamination"]
        == list(dict.fromkeys(ids["packing"]))
        == [None, 3, 4, 7, 8]
    )


def test_drops_contaminated_documents_even_if_line_dedup_alters_the_quote(
    spark, tmp_path
):
    long_quote = "\n".join(generate_text(seed, 12) for seed in (101, 102, 103))
    short_quote = "\n".join(generate_text(seed, 5) for seed in (104, 105, 106))
    quotes = [long_quote, long_quote, short_quote, short_quote, generate_text(104, 5)]
    texts = [
        f"{generate_text(n, 80)} {quote} {generate_text(10 + n, 80)}"
        for n, quote in enumerate(quotes)
    ]
    write_input_table(spark, tmp_path, "benchmark", [(1, long_quote), (2, short_quote)])
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    packed_df = corpus_pipeline.run(
        spark, write_input_table(spark, tmp_path, "documents", rows)
    )
    assert {row.doc_id for row in packed_df.collect()} == {4}


def test_downstream_stages_handle_null_and_empty_text(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", None, None, 0)]
    docs_df = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    data_dir = write_input_table(spark, tmp_path, "benchmark", [(None, None)])
    line_deduped, near_deduped, decontaminated, packed = (
        stage(spark, docs_df, data_dir).orderBy("doc_id").collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert line_deduped == decontaminated == rows and near_deduped == rows[:1]
    assert [row.length for row in packed] == [1, 1]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_input_table(spark, tmp_path, "benchmark", [])
    assert corpus_pipeline.run(
        spark, write_input_table(spark, tmp_path, "documents", [])
    ).isEmpty()
