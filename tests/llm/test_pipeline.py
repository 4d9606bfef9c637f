"""Test the corpus pipeline stages with injected bad records. The credential is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
)
from tests.llm.test_tokens import expected_pieces
from tests.support import collect_sorted_rows, settings

BENCHMARK_ITEM = generate_prose(50, 20)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_pipeline_drops_or_redacts_bad_documents_and_preserves_clean_ones(
    spark, corpus_dir
):
    clean_rows = [
        *((n, generate_prose(n)) for n in range(10)),
        (10, generate_prose(10, 30_000)),
    ]
    bad_rows = [
        (20, generate_prose(20).replace(" ", "$$$ ")),
        (21, None),
        (22, generate_prose(1)),
        (23, f"{generate_prose(10, 30_000)} Again."),
        (24, f"{generate_prose(24)} {BENCHMARK_ITEM}"),
        (25, f"{generate_prose(25)} token=madeup-value"),
        clean_rows[0],
    ]
    table = pa.table(list(zip(*clean_rows, *bad_rows)), ["doc_id", "text"])
    pq.write_table(table, corpus_dir / "documents.parquet")
    pieces = corpus_pipeline.run(spark, str(corpus_dir))
    assert collect_sorted_rows(
        pieces, "doc_id", "start", "ids", "doc_tokens"
    ) == expected_pieces([*clean_rows, (25, f"{generate_prose(25)} [REDACTED]")], 2048)


def test_decontamination_drops_near_match_with_insertion_in_every_ngram(
    spark, corpus_dir
):
    words = BENCHMARK_ITEM.split()
    near_match = " inserted ".join(
        " ".join(words[pos : pos + 7]) for pos in range(0, len(words), 7)
    )
    docs = make_documents_df(
        spark, [(1, generate_prose(1)), (2, f"{generate_prose(2)} {near_match}")]
    )
    assert collect_sorted_rows(
        corpus_pipeline.decontaminate(spark, docs, str(corpus_dir)), "doc_id"
    ) == [(1,)]


def test_cli_writes_output_of_every_stage(spark, corpus_dir):
    rows = [
        (1, generate_prose(1)),
        (2, None),
        (3, generate_prose(1)),
        (4, f"{generate_prose(4)} {BENCHMARK_ITEM}"),
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), corpus_dir / "documents.parquet"
    )
    output_dir = corpus_dir / "prepared"
    assert (
        corpus_pipeline.main(
            [f"--corpus-dir={corpus_dir}", f"--output-dir={output_dir}"]
        )
        == 0
    )
    ids_by_stage = [
        sorted(pq.read_table(output_dir / name)["doc_id"].to_pylist())
        for name in STAGES
    ]
    assert ids_by_stage == [[1, 3, 4], [1, 4], [1], [1], [1]]


@pytest.mark.parametrize(
    ("name", "rows_out"), list(zip(STAGES, [4, 5, 9, 9, 9], strict=True))
)
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, rows_out
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    result = STAGES[name](spark, docs, str(corpus_dir))
    assert len(result.collect()) == rows_out
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result, "row", "kept", "text_hash")) == {
            ("extra",) * 3
        }
    assert (
        STAGES[name](spark, make_documents_df(spark, []), str(corpus_dir)).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "shuffles"), [("quality_rules", 0), ("simhash_near_dedup", 2)]
)
def test_filter_stages_shuffle_texts_and_keys_at_most_once(
    spark, tmp_path, name, shuffles
):
    pq.write_table(
        pa.table({"doc_id": [1], "text": [generate_prose(1)]}),
        tmp_path / "documents.parquet",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered = STAGES[name](spark, spark.read.parquet(str(tmp_path)), str(tmp_path))
        assert get_executed_plan(filtered).count("Exchange") == shuffles


def test_redaction_updates_n_chars_only_for_changed_texts(spark):
    docs = make_documents_df(
        spark, [(1, "token=madeup-value"), (2, "pwd=alone"), (3, None)]
    )
    redacted = corpus_pipeline.redact(spark, docs.selectExpr("*", "18L AS n_chars"), "")
    assert collect_sorted_rows(redacted, "doc_id", "n_chars") == [
        (1, 10),
        (2, 18),
        (3, 18),
    ]
