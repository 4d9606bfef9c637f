"""Text quality signals, computed per row with built-in functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coverlake.llm.documents import select_keyed_texts

REPEAT_WINDOW = 3
START_MASK = 0xFFFFFFFF


def compute_text_signals(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """Return each row's key, the full ``row`` if ``with_rows`` is set, and the counts below.

    * ``n_words``, split on ASCII whitespace, and ``word_chars``, their total code points
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_non_letters`` and ``n_capitals``: non-letter and uppercase characters in words
    * ``n_letterless_words``, and ``n_short_words`` of one to three letters
    * ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once

    All counts are zero for a null or blank text.
    """
    texts = select_keyed_texts(docs, with_rows)
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(r"\S+"), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
            "non_letters": regexp_replace("text", r"[a-z\s\p{L}\p{M}]+", ""),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("non_letters", lit("[#*$%&|<>]")),
        "n_non_letters": length("non_letters"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_letterless_words": _count_words(r"[^\s\p{L}]++"),
        "n_short_words": _count_words(r"\p{L}{1,3}+"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    signal_columns = (
        count.cast("bigint").alias(name) for name, count in counts.items()
    )
    return tokenized.select(*texts.drop("text").columns, *signal_columns)


def _count_words(pattern: str) -> Column:
    return regexp_count(concat(lit(" "), "text"), lit(rf"\s{pattern}(?!\S)"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram.

    All n-grams are sorted by hash, which is cheap, then the few that collide by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + shift] for shift in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(START_MASK).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = _filter_to_duplicate_keys(
        transform(starts, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    duplicates = _filter_to_duplicate_keys(
        transform(candidates, unpack_ngram), lambda x: x["words"]
    )
    covered_indices = transform(
        duplicates["start"], lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    n_covered = size(array_distinct(flatten(covered_indices)))
    return when(size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_to_duplicate_keys(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_items, index + step)) for step in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    # Pass the sorted array as a lambda argument so it is evaluated once, not once per item.
    return transform(array(sort_array(items)), keep_adjacent_duplicates)[0]
