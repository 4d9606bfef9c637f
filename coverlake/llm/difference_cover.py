"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). The
suffixes at a *sample* of positions are ranked first. For any two positions, some common offset
below ``PERIOD`` shifts both onto sampled positions, so suffixes sharing their first ``PERIOD``
bytes are ordered by a single rank comparison, however long their common prefix is. The suffix array
is then generated one bucket at a time and is never held in memory in full.
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 64
# A difference cover: every residue modulo PERIOD is the difference of two of these.
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
WORD_BYTES = 8
# Number of suffixes sampled when choosing each bucket splitter.
OVERSAMPLING = 64


def _build_sample_offsets() -> np.ndarray:
    """Return the smallest offset that shifts each pair of residues onto sampled positions."""
    residues = np.arange(PERIOD)
    is_sampled = np.isin((residues[:, None] + residues) % PERIOD, COVER)
    return (is_sampled[:, None, :] & is_sampled).argmax(axis=2).astype(np.uint8)


SAMPLE_OFFSETS = _build_sample_offsets()
COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


class _SortState:
    """State of a multi-pass sort of positions. ``opens`` flags the start of each tie group."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.opens = np.zeros(len(positions) + 1, bool)
        self.opens[[0, -1]] = True

    def tied(self) -> np.ndarray:
        """Return the indices of all positions that are still tied with another."""
        return np.flatnonzero(~(self.opens[:-1] & self.opens[1:]))

    def split(self, indices: np.ndarray, keys: np.ndarray) -> None:
        """Sort and split the groups at ``indices`` by ``keys``, skipping single-key groups."""
        is_group_start = self.opens[indices]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(indices) + 1, bool)
        needs_sort[group_ids[1:][(keys[1:] != keys[:-1]) & ~is_group_start[1:]]] = True
        selected = np.flatnonzero(needs_sort[group_ids])

        by_key = selected[np.argsort(keys[selected])]
        by_group = (
            np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        )
        order = by_key[by_group]
        self.positions[indices[selected]] = self.positions[indices[order]]
        self.opens[indices[selected[1:]]] |= keys[order[1:]] != keys[order[:-1]]

    def ranks(self) -> np.ndarray:
        return np.cumsum(self.opens[:-1], dtype=np.int32)


class SuffixSorter:
    """Sorts any subset of a text's suffixes, storing ranks for only 9 of every 64 positions."""

    def __init__(self, text: bytes):
        self._size = len(text)
        padded = text + bytes(PERIOD + WORD_BYTES)
        self._words = np.ndarray((self._size + PERIOD,), ">u8", padded, strides=(1,))
        self._random = np.random.default_rng(0)
        self._rank_sample()

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct ``positions`` in buckets of about ``bucket_size``."""
        if len(positions) <= bucket_size:
            yield self._sorted(positions)
            return
        candidates = self._random.choice(
            positions, min(len(positions), OVERSAMPLING), replace=False
        )
        splitter = self._sorted(candidates)[len(candidates) // 2]
        blocks = np.array_split(positions, len(positions) // bucket_size)
        is_lower = np.concatenate([self._precede(block, splitter) for block in blocks])
        yield from self.buckets(positions[is_lower], bucket_size)
        yield from self.buckets(positions[~is_lower], bucket_size)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Flag suffix pairs that share a ``length``-byte prefix. Neither suffix may be shorter."""
        matching = np.arange(len(left))
        for depth in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
            matching = matching[
                self._word(left[matching] + depth)
                == self._word(right[matching] + depth)
            ]
        has_common_prefix = np.zeros(len(left), bool)
        has_common_prefix[matching] = True
        return has_common_prefix

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _by_first_period(self, positions: np.ndarray) -> _SortState:
        state = _SortState(positions)
        for depth in range(0, PERIOD, WORD_BYTES):
            tied_indices = state.tied()
            state.split(tied_indices, self._word(state.positions[tied_indices] + depth))
        return state

    def _rank_sample(self) -> None:
        """Rank sampled suffixes by prefix doubling; shifts by whole periods stay in the sample."""
        sample = (np.arange(0, self._size, PERIOD)[:, None] + COVER).ravel()
        state = self._by_first_period(sample[sample < self._size])
        self._ranks = np.zeros(len(sample), np.int32)
        depth = PERIOD
        while True:
            self._ranks[self._slot(state.positions)] = state.ranks()
            if not len(tied_indices := state.tied()):
                return
            state.split(tied_indices, self._rank(state.positions[tied_indices] + depth))
            depth *= 2

    @staticmethod
    def _slot(sample_positions: np.ndarray) -> np.ndarray:
        return (
            sample_positions // PERIOD * len(COVER)
            + COVER_INDEX[sample_positions % PERIOD]
        )

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Ranks decrease past the text's end, so a prefix sorts first."""
        ranks = self._ranks.take(self._slot(sample_positions), mode="clip")
        return np.where(sample_positions < self._size, ranks, -sample_positions)

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes, returning -1, 0 or 1."""
        offsets = SAMPLE_OFFSETS[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + offsets) - self._rank(right + offsets))

    def _precede(self, positions: np.ndarray, splitter: np.int64) -> np.ndarray:
        is_lower = np.zeros(len(positions), bool)
        tied_indices = np.arange(len(positions))
        for depth in range(0, PERIOD, WORD_BYTES):
            words = self._word(positions[tied_indices] + depth)
            splitter_word = self._word(splitter + depth)
            is_lower[tied_indices] = words < splitter_word
            tied_indices = tied_indices[words == splitter_word]
        is_lower[tied_indices] = (
            self._compare_tied(positions[tied_indices], splitter) < 0
        )
        return is_lower

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all ties at once by sample rank."""
        state = self._by_first_period(positions)
        while len(tied_indices := state.tied()):
            tied_positions = state.positions[tied_indices]
            starts = np.flatnonzero(state.opens[tied_indices])
            sizes = np.diff(starts, append=len(tied_indices))
            pivots = np.repeat(
                tied_positions[starts + self._random.integers(sizes)], sizes
            )
            state.split(tied_indices, self._compare_tied(tied_positions, pivots))
        return state.positions
