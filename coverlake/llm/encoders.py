"""A common tokenizer interface: ``tokenizers`` for .json files, ``sentencepiece`` for .model.

Encoders never add BOS/EOS tokens, truncate or pad. Special tokens inside a text get the underlying
library's default handling.
"""

import os
import re
from collections.abc import Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from coverlake.llm.batches import (
    TEXTS_PER_SLICE,
    concatenated_ranges,
    lengths_to_offsets,
    to_binary_array,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Maximum distinct words concatenated into one chunk, and maximum chunks per tokenizer call.
WORDS_PER_CHUNK = 64


class TokenBatch(NamedTuple):
    """Flattened token ids for a batch; text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


class TokenBoundaries(NamedTuple):
    """A text's token count and the boundaries at which tokenization restarts.

    ``tokens_before`` is keyed by boundary offset in code points. No token spans a boundary, and
    the text after it is encoded independently of the text before it.
    """

    n_tokens: int
    tokens_before: dict[int, int]


class Vocabulary(NamedTuple):
    """Tokenizer file contents, serialised with the tasks so executors need no local copy."""

    suffix: str
    content: bytes

    def encoder(self) -> "JsonEncoder | PieceEncoder":
        return (JsonEncoder if self.suffix == ".json" else SentencePieceEncoder)(
            self.content
        )


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a local tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if file.suffix not in (".json", ".model"):
        raise ValueError(
            f"{file} is neither a tokenizers .json nor a sentencepiece .model"
        )
    return Vocabulary(file.suffix, file.read_bytes())


def _to_token_batch(id_lists) -> TokenBatch:
    arrays = [np.asarray(ids, "<u4") for ids in id_lists]
    return TokenBatch(
        np.concatenate([np.empty(0, "<u4"), *arrays]),
        lengths_to_offsets([*map(len, arrays)]),
    )


class JsonEncoder:
    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = self._tokenizer.get_added_tokens_decoder()
        # A split special token is encoded as plain text, so boundaries near a split are unreliable.
        self.unsafe_margin = max(
            (len(token.content) for token in self._added.values()), default=1
        )
        self._token_bytes = (
            self._measure_tokens() if self._is_plain_byte_level() else None
        )

    def encode(self, texts: Sequence[bytes]) -> TokenBatch:
        """Encode valid UTF-8 texts as token ids."""
        if self._token_bytes is not None:
            return self._encode_distinct_words(texts)
        encode = self._tokenizer.encode
        return _to_token_batch(
            encode(text.decode(), add_special_tokens=False).ids for text in texts
        )

    def boundaries(self, text: str) -> TokenBoundaries:
        """Find pre-token boundaries, where the pre-tokenizer restarts and merges never cross."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_ids = encoding.word_ids
        tokens_before = {
            offsets[i][0]: i
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1] and offsets[i][0] >= offsets[i - 1][1]
        }
        return TokenBoundaries(len(word_ids), tokens_before)

    def _is_plain_byte_level(self) -> bool:
        """Return whether tokens preserve the input bytes and spaces attach to the next word."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._added.values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model := self._tokenizer.model, tokenizers.models.BPE)
            and not (
                model.continuing_subword_prefix
                or model.end_of_word_suffix
                or model.dropout
            )
            and all(
                model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and all(
                re.fullmatch(r"[\w<>|/\[\]-]+", token.content, re.ASCII)
                for token in added_tokens
            )
        )

    def _measure_tokens(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def _encode_distinct_words(self, texts: Sequence[bytes]) -> TokenBatch:
        """Tokenize each distinct word only once, giving the same ids as encoding the full texts."""
        batches = [_split_words(batch) for batch in batched(texts, TEXTS_PER_SLICE)]
        words = pa.chunked_array(
            [words for words, _ in batches], pa.binary()
        ).dictionary_encode()
        words_per_text = [count for _, counts in batches for count in counts]
        del batches
        if not len(words):
            return _to_token_batch([] for _ in texts)

        word_tokens = self._encode_words(words.chunks[-1].dictionary)
        token_counts = np.diff(word_tokens.offsets).astype(np.int32)
        word_indices = np.concatenate(
            [chunk.indices.to_numpy() for chunk in words.chunks]
        )
        return _to_token_batch(
            word_tokens.ids[
                concatenated_ranges(word_tokens.offsets[indices], token_counts[indices])
            ]
            for indices in np.split(
                word_indices, np.cumsum(words_per_text[:-1], dtype=np.int64)
            )
        )

    def _encode_words(self, words: pa.Array) -> TokenBatch:
        """Return each word's ids, encoding chunks that the pre-tokenizer splits back into words."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = words.buffers()[2][: offsets[-1]]
        is_chunk_boundary = ~_find_safe_boundaries(data)[offsets]
        is_chunk_boundary[::WORDS_PER_CHUNK] = True
        chunks = (
            to_binary_array(data, offsets[is_chunk_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = _to_token_batch(
            encode([batch])[0].ids for batch in batched(chunks, WORDS_PER_CHUNK)
        ).ids
        return TokenBatch(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _split_words(texts: Sequence[bytes]) -> tuple[pa.Array, list[int]]:
    """Split texts into independently encodable words; return the words and the count per text."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = _find_safe_boundaries(data)
    is_boundary[text_offsets] = True

    # In non-ASCII scripts, a space also starts a pre-token if non-whitespace follows it in the same
    # text. All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    byte_values = np.frombuffer(data, np.uint8)
    is_non_whitespace = (byte_values[1:] > 0xC2) & (
        (byte_values[1:] < 0xE1) | (byte_values[1:] > 0xE3)
    )
    is_boundary[:-2] |= (
        (byte_values[:-1] == ord(" ")) & is_non_whitespace & ~is_boundary[1:-1]
    )

    word_offsets = np.flatnonzero(is_boundary)
    return (
        to_binary_array(data, word_offsets),
        np.diff(np.searchsorted(word_offsets, text_offsets)).tolist(),
    )


def _find_safe_boundaries(data) -> np.ndarray:
    """Flag offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These lie between a visible ASCII character and a space, or a lowercase letter and "," or ".".
    """
    byte_values = np.frombuffer(data, np.uint8)
    before, after = byte_values[:-1], byte_values[1:]
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = (before > 0x20) & (before < 0x7F) & (after == ord(" "))
    is_punctuation = (after == ord(",")) | (after == ord("."))
    is_boundary[1:-1] |= (before >= ord("a")) & (before <= ord("z")) & is_punctuation
    return is_boundary


class SentencePieceEncoder:
    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        self._joinable = {pair for piece in pieces for pair in pairwise(piece)}
        self.unsafe_margin = max(map(len, pieces))

    def encode(self, texts: Sequence[bytes]) -> TokenBatch:
        """Encode valid UTF-8 texts as token ids."""
        return _to_token_batch(self._processor.encode(text.decode()) for text in texts)

    def boundaries(self, text: str) -> TokenBoundaries:
        """Find boundaries between characters that are never adjacent in any vocabulary piece."""
        encoding = self._processor.encode(text, out_type="offset_mapping")
        offsets = encoding["offsets"]
        pieces = encoding["pieces"]
        tokens_before = {
            offsets[i][0]: i
            for i in range(1, len(pieces))
            if offsets[i - 1][0] < offsets[i][0]
            and (pieces[i - 1][-1], pieces[i][0]) not in self._joinable
        }
        return TokenBoundaries(len(pieces), tokens_before)
