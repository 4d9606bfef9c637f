"""Corpus reports: each applies one operator to a full table and summarises the output.

The corpus directory contains ``documents.parquet`` and, for some reports, ``benchmark`` or
``pages``. Texts and token ids are replaced with digests, so runs can be compared without
transferring the underlying data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from coverlake.llm.credentials import STRONG_KINDS, find_secrets
from coverlake.llm.decontamination import find_contamination
from coverlake.llm.documents import read_table
from coverlake.llm.licenses import scan_licenses
from coverlake.llm.packing import pack_documents
from coverlake.llm.quality import score_quality
from coverlake.llm.repeats import remove_repeats
from coverlake.llm.simhash import near_duplicate_groups
from coverlake.llm.token_counts import count_tokens
from coverlake.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
# Maximum number of inserted words allowed in a near match of a benchmark n-gram.
QUOTE_SLOP = 2
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report secrets per document: counts per strong kind, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the bytes removed per document by substring deduplication (100-byte minimum)."""
    return remove_repeats(
        read_table(spark, corpus_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed training sequences."""
    docs = read_table(spark, corpus_dir, "documents")
    chunks = pack_documents(docs, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    ``n_near_hit`` and ``n_near_items`` also include matches with up to ``QUOTE_SLOP`` inserted
    words, which count as hits themselves. All other columns count exact matches only.
    """
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10, slop=QUOTE_SLOP).select(
        "doc_id",
        "n_words",
        col("n_exact_hit").alias("n_hit"),
        size("exact_item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("exact_item_ids", ","), 256).alias("items_sha256"),
        (col("n_exact_hit") > 0).alias("contaminated"),
        col("n_hit").alias("n_near_hit"),
        size("item_ids").cast("bigint").alias("n_near_items"),
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    return count_tokens(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's licence labels and its first and last base phrase positions."""
    scanned = scan_licenses(read_table(spark, corpus_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("detections", lambda match: match.is_base)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked by a rule matching its URL or an alias."""
    verdicts = filter_urls(
        read_table(spark, corpus_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash and connected component, linking at Hamming distance <= 4."""
    docs = read_table(spark, corpus_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=4, max_distance=4).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's main quality signals, filter result and probability of being good."""
    return score_quality(read_table(spark, corpus_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "good_probability"],
    )
