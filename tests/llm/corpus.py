"""Helpers for testing with small synthetic corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tests.support import data_dir

SYLLABLES = [
    "ka",
    "lo",
    "min",
    "ter",
    "su",
    "ré",
    "ban",
    "o",
    "dis",
    "wen",
    "pa",
    "ish",
]
FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in", "is", "it"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "text_hash",
    "row",
    "key",
    "n_words",
    "kept",
    "fingerprint",
    "spans",
    "start",
    "a.b",
]


def generate_prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(n_words)) + "."


# Nulls, blanks, duplicate rows, a duplicate id, and characters of every UTF-8 byte length.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-2, "Ünï\x00 İ K ſ\u00a0x\u2028y 🙂 a\x1cb \x85"),
    (900, generate_prose(900)),
    (900, generate_prose(900)),
    (900, generate_prose(901)),
    (None, generate_prose(902)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, adding columns that conflict with internal names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )


def stored_rows(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir(scale), f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_results_by_row(
    spark: SparkSession, rows: list[tuple], result: DataFrame
) -> list[dict]:
    """Collect results in input order, asserting that each input row has exactly one."""
    texts = pa.table({"text": pa.array([text or "" for _, text in rows], pa.string())})
    hashes = (
        spark.createDataFrame(texts).select(xxhash64("text")).toArrow()[0].to_pylist()
    )
    results_by_key = {}
    for record in result.toArrow().to_pylist():
        results_by_key.setdefault((record["doc_id"], record["text_hash"]), []).append(
            record
        )
    ordered = [
        results_by_key[doc_id, text_hash].pop()
        for (doc_id, _), text_hash in zip(rows, hashes)
    ]
    assert not any(results_by_key.values())
    return ordered


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
