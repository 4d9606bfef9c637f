"""Run a pipeline of corpus stages, checkpointing to a lake so an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coverlake.errors import LakeError
from coverlake.llm.documents import read_table
from coverlake.plans.run_log import logged_stage
from coverlake.sources.lake import Lake
from coverlake.sources.storage import estimate_input_bytes, join_path

# Marker file in the lake that records the input corpus of its stages.
CORPUS_MARKER_FILE = "_corpus"
INPUT_TABLES = ("documents", "benchmark")

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(stages: Sequence[Stage], corpus_dir: str, lake: Lake) -> DataFrame:
    """Write each stage's output under its name in ``lake``, and return the last one.

    A stage's directory appears only once it is complete. The run resumes at the first stage without
    one and reruns all downstream stages. Raises ``LakeError`` if the lake was initialised from a
    different corpus directory, or from tables of a different size.
    """
    with lake.locked():
        _require_same_corpus(corpus_dir, lake)
        docs = read_table(lake.spark, corpus_dir, "documents")
        for index, (name, stage) in enumerate(stages):
            if not lake.exists(name):
                with logged_stage(name.upper()) as metrics, lake.update() as update:
                    output_df = update.write(name, stage(lake.spark, docs, corpus_dir))
                    metrics.update(ROWS_IN=docs.count(), ROWS_OUT=output_df.count())
                    for downstream_name, _ in stages[index + 1 :]:
                        update.drop(downstream_name)
            docs = lake.read(name)
    return docs


def _require_same_corpus(corpus_dir: str, lake: Lake) -> None:
    sizes = {
        name: estimate_input_bytes(read_table(lake.spark, corpus_dir, name))
        for name in INPUT_TABLES
    }
    signature = ", ".join(
        f"{join_path(corpus_dir, name)} ({sizes[name]} bytes)" for name in sizes
    )
    if not lake.exists(CORPUS_MARKER_FILE):
        lake.storage.write_text(lake.path(CORPUS_MARKER_FILE), signature)
    elif (
        stored_signature := lake.storage.read_text(lake.path(CORPUS_MARKER_FILE))
    ) != signature:
        raise LakeError(
            f"{lake.root} was begun from {stored_signature}, not from {signature}"
        )
