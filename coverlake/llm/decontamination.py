"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from coverlake.llm.documents import DOCUMENT_KEY, drop_documents, text_or_empty
from coverlake.llm.phrase_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
    extract_terms,
)
from coverlake.operators.joins import lookup_join, union_by_name
from coverlake.sources.scratch import materialise, stores_result


def item_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Return ``item_id`` (as a string) and ``terms`` for each sliding window of ``window_words``.

    An item shorter than the window yields a single window, and an item with no words yields none.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), extract_terms(text_or_empty()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return items_df.select("item_id", explode(windows).alias("terms")).filter(
        "size(terms) > 0"
    )


def find_contamination_in_index(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Run the ``find_contamination`` check against a prebuilt phrase index.

    A window shared by many items, such as common instructions, is searched for only once. Its items
    are joined once per matching document, regardless of how often it occurs in that document.
    """
    windows_df = item_windows(benchmark, window_words).withColumn(
        "label", array_join("terms", " ")
    )
    windows_df = materialise(windows_df.distinct(), "item-windows")
    matches_df = materialise(find_phrases(index, windows_df, slop), "window-matches")
    labels_df = matches_df.select(*DOCUMENT_KEY, "label", "is_exact").distinct()
    matched_items_df = lookup_join(labels_df, windows_df.drop("terms"), ["label"])
    spans_df = matches_df.select(
        *DOCUMENT_KEY, "is_exact", struct("start", "end").alias("span")
    )
    agg_inputs = {
        "spans": col("span"),
        "item_ids": col("item_id"),
        "exact_spans": when(col("is_exact"), col("span")),
        "exact_item_ids": when(col("is_exact"), col("item_id")),
    }
    agg_exprs = (
        sort_array(collect_set(expr)).alias(name) for name, expr in agg_inputs.items()
    )
    hits_df = (
        union_by_name(spans_df, matched_items_df).groupBy(*DOCUMENT_KEY).agg(*agg_exprs)
    )
    result_df = lookup_join(get_indexed_documents(index), hits_df, DOCUMENT_KEY, "left")
    return result_df.withColumns(
        {name: coalesce(name, array()) for name in agg_inputs}
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        _count_covered_words(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
        _count_covered_words(col("exact_spans")).alias("n_exact_hit"),
        "exact_item_ids",
    )


@stores_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Index ``docs`` and search for every word window in ``benchmark`` (``item_id``, ``text``).

    Returns each row's key, ``n_words``, the matching word ``spans``, ``n_hit`` (the number of words
    covered by any span) and the matched ``item_ids``, sorted as strings. A match may contain up to
    ``slop`` extra words. ``n_exact_hit`` and ``exact_item_ids`` cover only exact matches, so they
    do not depend on ``slop``.

    Null texts have no words, and an empty benchmark matches nothing. Items with the same id count
    once. An item with a null id contributes hits but is not listed. Texts are indexed in full. Rows
    with null or duplicate ids each get the result for their own text. Other columns are ignored,
    and empty input gives an empty result.
    """
    index = materialise(build_index(docs), "phrase-index")
    return find_contamination_in_index(index, benchmark, window_words, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns.

    A match may contain up to ``slop`` extra words.
    """
    contamination_df = find_contamination(docs, benchmark, window_words, slop)
    return drop_documents(docs, contamination_df.filter("n_hit > 0"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. ``spans`` must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_new_words = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + n_new_words).alias("words"), max_end.alias("reach")
        )

    zero = lit(0).cast("bigint")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
