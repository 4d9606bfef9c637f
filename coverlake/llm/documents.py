"""Shared helpers and conventions for document operators.

* Only ``doc_id`` and ``text`` are read, so other columns can have any name and any value.
* Null text is treated as an empty string. A null ``doc_id`` is kept and sorts last.
* A *document* is a distinct pair of id and text. Results include ``text_hash`` and ``doc_id``, so
  they can be joined back to the input rows even when ids are null or duplicated.
* Unless documented otherwise, an operator returns one row per input row, duplicate rows get the
  same result, and empty input gives an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, xxhash64

from coverlake.operators.joins import lookup_join
from coverlake.operators.ordering import get_latest_per_key
from coverlake.operators.partitioning import repartition_for_parallelism
from coverlake.sources.scratch import materialise
from coverlake.sources.storage import join_path

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, non-null ``text`` and optionally the full ``row``."""
    row_columns = [struct("*").alias("row")] if with_rows else []
    return repartition_for_parallelism(
        docs.select(*_key_columns(), text_or_empty().alias("text"), *row_columns)
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the full ``row``, as a struct to avoid name clashes."""
    return docs.select(*_key_columns(), struct("*").alias("row"))


def drop_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose document key is in ``excluded_df``, preserving all columns."""
    # Materialise the keys so Spark knows their size; if small, a broadcast avoids shuffling text.
    keys_df = materialise(
        excluded_df.select(*DOCUMENT_KEY).distinct(), "unwanted-documents"
    )
    return lookup_join(keyed_rows(docs), keys_df, DOCUMENT_KEY, "anti").select("row.*")


def select_unique_documents(docs: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document key in ``included_df``, preserving all columns.

    Ties between rows with the same key are broken deterministically by their other column values.
    """
    join_key = concat_ws(":", *DOCUMENT_KEY).alias("key")
    tiebreaker = col("row").dropFields("text").cast("string")
    deduplicated_df = get_latest_per_key(
        keyed_rows(docs).select(join_key, "row"), ["key"], [tiebreaker]
    )
    # An inner join on the window's partition key reuses its shuffle, with duplicates removed.
    return deduplicated_df.join(included_df.select(join_key).distinct(), "key").select(
        "row.*"
    )
