"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is
checkpointed to Parquet, so losing an executor never recomputes an earlier stage. All stages but the
last preserve their input columns, whatever their names, including nulls. Every stage processes
texts without truncation and accepts an empty table. Duplicate rows are kept or dropped together,
except that deduplication keeps one of them.

When run as a script, it saves each stage's result in an output directory and resumes from there.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from coverlake.errors import LakeError
from coverlake.llm.credentials import redact_secrets
from coverlake.llm.decontamination import drop_contaminated
from coverlake.llm.documents import read_table
from coverlake.llm.packing import pack_documents
from coverlake.llm.quality import drop_low_quality
from coverlake.llm.queries import END_OF_DOCUMENT, QUOTE_SLOP, SEQUENCE_TOKENS
from coverlake.llm.simhash import drop_near_duplicates
from coverlake.llm.stages import run_stages
from coverlake.plans.run_log import log
from coverlake.session import build_session
from coverlake.sources.lake import Lake
from coverlake.sources.scratch import release, stores_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality vote, including null, empty and very short texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item. Null texts are kept.

    A match allows up to ``QUOTE_SLOP`` other words between the ten.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window_words=10, slop=QUOTE_SLOP)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the affected texts. No rows are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text produces only the end-of-document id.
    """
    chunks = pack_documents(docs, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final materialised result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = stores_result(stage)(spark, docs, sf_dir)
        release(stage_input)
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the stages that have no result in the output directory yet and return the exit code."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--corpus-dir", required=True, help="holds documents and benchmark"
    )
    parser.add_argument("--output-dir", required=True, help="gets one folder per stage")
    parser.add_argument(
        "--run-id", help="a retry with the same id takes over a stale lock"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    try:
        run_stages(
            STAGES, options.corpus_dir, Lake(spark, options.output_dir, options.run_id)
        )
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
