"""Test that each pipeline stage removes exactly the test data injected for it."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    to_sorted_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.frames import create_local_df
from tillwatch.llm import queries
from tillwatch.sources.folders import materialize

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60) for doc_id in range(40)} | {
    40: generate_text(40, 100_000),
    None: generate_text(41, 60),
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 60).replace(" ", "### ") for doc_id in range(100, 120)
}
INJECTED_DOCS = {
    200: None,
    201: "",
    300: f"{generate_text(300, 20)}\n{PASSAGE}",
    301: f"{PASSAGE}\n{generate_text(301, 20)}",
    302: CLEAN_DOCS[1],
    400: f"{CLEAN_DOCS[2]} more",
    500: f"{generate_text(500, 30)} {ITEM}",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    label_rows = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if doc_id not in (5, 105)
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = create_local_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (3, CLEAN_DOCS[3])])
    )
    docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    input_dtypes, remaining_ids = docs.dtypes, set(texts)
    dropped_by_stage = [{*LOW_QUALITY_DOCS, 200, 201}, {302}, {400}, {500}]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= dropped_ids
        assert {
            doc_id for (doc_id,) in to_sorted_rows(docs, "doc_id")
        } == remaining_ids and docs.dtypes == input_dtypes

    expected = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {
        301: generate_text(301, 20)
    }
    assert to_sorted_rows(docs, "doc_id", "text", "n_chars") == to_sorted_rows(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BPE_FILE))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert to_sorted_rows(
        encoded_df, "doc_id", "token_ids", "round_trips"
    ) == to_sorted_rows(
        (doc_id, tokenizer.encode(text).ids, True) for doc_id, text in expected.items()
    )
    assert_conflicting_columns_preserved(encoded_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, CLEAN_DOCS[1]), (2, CLEAN_DOCS[1]), (3, None)]]
)
def test_cli_runs_pipeline_end_to_end(spark, data_dir, monkeypatch, rows):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main([data_dir, f"{data_dir}/out"])
    assert to_sorted_rows(spark.read.parquet(f"{data_dir}/out"), "doc_id") == [
        row[:1] for row in rows[:1]
    ]
