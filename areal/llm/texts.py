"""Convert the texts in an Arrow batch to flat arrays of bytes, words and hashes."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from areal.functions.columns import ColumnOrName, as_column, named_struct
from areal.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    pack,
    ranges,
    unpack_buffers,
)

CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Coerce the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` cleaned by `sanitize_text`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key(text: ColumnOrName = "text") -> Column:
    """Build a join key that distinguishes rows even if `doc_id` is null or has multiple texts."""
    return named_struct(doc_id=col("doc_id").cast("long"), variant=xxhash64(text))


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` bytes; an oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by `text` size to bound the size of arrays derived from them."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def concat_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, ...]:
    """Wrap each text in `before` and `after`, and return the concatenated bytes and offsets."""
    return unpack_buffers(
        pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    )


def build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z, then maps non-matching bytes to spaces."""
    lowercased = bytes(range(256)).lower()
    return bytes(
        byte if re.fullmatch(word_byte_pattern, bytes([byte])) else _SPACE
        for byte in lowercased
    )


# Word delimiters: ASCII whitespace for NON_SPACE, any non-alphanumeric ASCII for ALPHANUMERIC.
NON_SPACE = build_translation_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_translation_table(rb"[0-9a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's start and end offsets in `data`, and each text's word range."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, offsets = concat_texts(texts, before=b" ")
        # Padding terminates the last word and keeps 8-byte reads from anywhere in it in bounds.
        data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, offsets), offsets[:-1] + 1
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.ends - self.starts)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each given byte range of `data`."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        head_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head_blocks + lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_indices] - 1) // 8
        range_indices = np.repeat(long_indices, tail_block_counts)
        block_offsets = 8 * ranges(1, tail_block_counts)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - block_offsets, 8)]
        tail_hashes = mix64(
            (blocks[starts[range_indices] + block_offsets] & masks)
            ^ mix64(block_offsets.astype(np.uint64))
        )
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_block_counts)[:-1])
        )
        return hashes

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at `indices`, or of all words by default."""
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        indices = np.arange(len(self.starts)) if indices is None else indices
        return pack(self.data, word_and_gap_offsets).take(2 * indices)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
