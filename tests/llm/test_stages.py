"""Test stage checkpointing and resuming an interrupted run."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverlake.errors import LakeError
from coverlake.llm.stages import run_stages
from coverlake.sources.lake import Lake
from tests.support import inject_task_failure, collect_sorted_rows


def write_corpus(directory, n_documents: int) -> str:
    pq.write_table(
        pa.table({"id": range(n_documents)}), directory / "documents.parquet"
    )
    pq.write_table(pa.table({"item_id": [1]}), directory / "benchmark.parquet")
    return str(directory)


def make_filter_stage(doc_id: int, calls: list[int]) -> tuple:
    def stage(spark, docs_df, corpus_dir):
        calls.append(doc_id)
        return docs_df.filter(f"id != {doc_id}")

    return f"without_{doc_id}", stage


def make_failing_stage(name: str) -> tuple:
    return name, lambda spark, docs_df, corpus_dir: inject_task_failure(docs_df)


def test_rerun_resumes_from_failed_stage(spark, lake, tmp_path, caplog):
    corpus_dir, calls = write_corpus(tmp_path, 4), []
    with pytest.raises(Exception, match="made-up outage"):
        run_stages(
            [make_filter_stage(0, calls), make_failing_stage("without_1")],
            corpus_dir,
            lake,
        )
    assert not lake.exists("without_1")

    stages = [make_filter_stage(doc_id, calls) for doc_id in range(3)]
    with caplog.at_level(logging.INFO, "coverlake"):
        assert collect_sorted_rows(
            run_stages(stages, corpus_dir, Lake(spark, lake.root))
        ) == [(3,)]
    assert calls == [0, 1, 2]
    assert "LAYER=WITHOUT_2 STATUS=SUCCESS ROWS_IN=2 ROWS_OUT=1" in caplog.text


def test_new_stage_invalidates_downstream_checkpoints_even_if_run_fails(lake, tmp_path):
    corpus_dir = write_corpus(tmp_path, 3)
    first_stage = make_filter_stage(0, [])
    last_stage = make_filter_stage(1, [])
    assert collect_sorted_rows(run_stages([last_stage], corpus_dir, lake)) == [
        (0,),
        (2,),
    ]
    with pytest.raises(Exception, match="made-up outage"):
        run_stages([first_stage, make_failing_stage("without_1")], corpus_dir, lake)
    assert collect_sorted_rows(
        run_stages([first_stage, last_stage], corpus_dir, lake)
    ) == [(2,)]


def test_rerun_rejects_changed_corpus(lake, tmp_path):
    run_stages([make_filter_stage(0, [])], write_corpus(tmp_path, 2), lake)
    with pytest.raises(LakeError, match="was begun from"):
        run_stages([make_filter_stage(0, [])], write_corpus(tmp_path, 50), lake)
    assert collect_sorted_rows(lake.read("without_0")) == [(1,)]
