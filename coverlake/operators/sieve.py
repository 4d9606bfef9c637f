"""Bloom filter used to avoid shuffling rows that cannot match a set of join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from coverlake.sources.scratch import materialise

KEYS_PER_WORD = 4
# Caps the broadcast size. Excess keys raise the false positive rate but cause no false negatives.
MAX_WORDS = 2**19


class KeyBloomFilter:
    """Bloom filter over materialised ``keys`` that splits rows into ``candidates`` and ``others``.

    Each key sets three bits in one 64-bit word. Candidates include every matching row plus some
    false positives, so an exact match must follow. Rows with equal keys, including null keys, are
    always classified the same way.
    """

    def __init__(self, keys: DataFrame):
        self._types = set(keys.dtypes)
        num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
        word_index = expr(f"pmod(shiftright({hash_sql}, 18), {num_words})")
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bitset = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_marks")
        )
        self._marks = broadcast(materialise(bitset, "key-marks"))
        self._is_marked = (word_index == col("_word")) & (
            bitmask.bitwiseAND(col("_marks")) == bitmask
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self._marks, self._is_marked, "semi")
            if self._suits(rows)
            else rows
        )

    def others(self, rows: DataFrame) -> DataFrame:
        if not self._suits(rows):
            return rows.limit(0)
        return rows.join(self._marks, self._is_marked, "anti")

    def _suits(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` has all key columns with matching data types.

        Equal values of different types hash differently, so on a mismatch every row is a candidate.
        """
        return self._types <= set(rows.dtypes)
