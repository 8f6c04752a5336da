"""Store a corpus as one contiguous array of token ids with Elias-Fano encoded document boundaries.

The array is split into segments at document boundaries. Segments are stored as binary values in
the Parquet table `segments`, so Spark can commit them on any file system and a failed task leaves
no partial output. Each row contains:

- `ids`: the concatenated token ids, little-endian and `id_bytes` wide;
- `boundaries`: the start offset of each document and the end offset of the last (see `elias_fano`);
- `doc_ids`: the document ids, with `first_id` and `last_id` for skipping segments on read;
- `part` and `offset`: the partition id and the segment's token offset within that partition.

The `parts` table holds the global `start` offset of each partition. It is written last.
"""

from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from areal.llm import elias_fano
from areal.llm.arrays import lengths_to_offsets, lists, pack, unpack_buffers
from areal.llm.stages import broadcast_model
from areal.llm.texts import Words, iter_chunks, select_id_and_text

SEGMENT_TEXT_BYTES = 2 << 20

_SEGMENT_SCHEMA = """part long, offset long, n_tokens long, first_id long, last_id long,
    doc_ids array<long>, boundaries binary, id_bytes long, ids binary"""
_PART_SCHEMA = "part long, start long"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" \x7f "


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write the token ids in `doc_id` order.

    A null or empty text yields only the EOS token. Null document ids sort first, and rows with
    duplicate ids are all written in a deterministic order. `output_dir` must not already contain
    token files. See `Encoder` for `by_word`.
    """
    spark = docs.sparkSession
    # Workers reuse a broadcast across tasks, which also preserves the encoder's word cache.
    broadcast_encoder = broadcast_model(spark, Encoder(tokenizer_file, eos_id, by_word))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in iter_chunks(batches, segment_text_bytes):
            ids, bounds = broadcast_encoder.value.encode(chunk["text"])
            yield pa.record_batch(
                {
                    "part": chunk["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "first_id": chunk["doc_id"][:1],
                    "last_id": chunk["doc_id"][-1:],
                    "doc_ids": lists(chunk["doc_id"], np.array([0, len(chunk)])),
                    "boundaries": [elias_fano.encode(bounds)],
                    "id_bytes": [ids.itemsize],
                    "ids": [ids.tobytes()],
                }
            )
            offset += len(ids)

    sorted_docs = select_id_and_text(docs).orderBy("doc_id", xxhash64("text"))
    partitioned_docs = sorted_docs.withColumn("part", spark_partition_id().cast("long"))
    # Segments are large values, so check the page size after every row and keep row groups small.
    parquet_options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.block.size": 16 << 20,
    }
    partitioned_docs.mapInArrow(encode_segments, _SEGMENT_SCHEMA).write.options(
        **parquet_options
    ).parquet(f"{output_dir}/segments")

    sizes = (
        _read_segments(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
    )
    sizes = sizes.sort_by("part")
    parts = pa.table(
        {
            "part": sizes["part"],
            "start": lengths_to_offsets(sizes["size"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(parts, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{output_dir}/parts"
    )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each document.

    `between` filters to an inclusive `doc_id` range. `start` is the document's global token offset.
    If `packed` is set, `ids` is a binary value of little-endian unsigned 32-bit integers instead of
    an array, matching the layout that a training job memory-maps.
    """
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{input_dir}/parts").collect()
    part_starts = spark.sparkContext.broadcast(dict(parts))

    def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _unpack_documents(
                    segment, part_starts.value[segment["part"].as_py()], between, packed
                )

    segments = _read_segments(spark, input_dir)
    if between:
        within_upper_bound = isnull("first_id") | (col("first_id") <= between[1])
        segments = segments.filter(within_upper_bound & (col("last_id") >= between[0]))
    ids_type = "binary" if packed else "array<int>"
    return segments.mapInArrow(
        unpack_segments, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _read_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{base_dir}/segments")


def _unpack_documents(
    segment: pa.StructScalar,
    part_start: int,
    between: tuple[int, int] | None,
    packed: bool,
) -> pa.RecordBatch:
    doc_ids = segment["doc_ids"].values
    start, end = 0, len(doc_ids)
    if between:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = doc_ids.null_count + int(np.searchsorted(non_null_ids, between[0]))
        end = max(
            start,
            doc_ids.null_count
            + int(np.searchsorted(non_null_ids, between[1], "right")),
        )
    bounds = elias_fano.EliasFano(segment["boundaries"].as_py())[
        np.arange(start, end + 1)
    ]
    ids = np.frombuffer(segment["ids"].as_buffer(), f"<u{segment['id_bytes'].as_py()}")
    ids = ids[bounds[0] : bounds[-1]].astype("<i4")
    return pa.record_batch(
        {
            "doc_id": doc_ids[start:end],
            "start": part_start + segment["offset"].as_py() + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": (pack if packed else lists)(ids, bounds - bounds[0]),
        }
    )


class Encoder:
    """Encode text with a tokenizer file, without special tokens, truncation or padding.

    Use `by_word` with tokenizers that discard whitespace and encode each word independently.
    It produces the same ids several times faster by tokenizing each distinct word only once.
    """

    def __init__(self, tokenizer_file: str, eos_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text("utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(eos_id, *self._tokenizer.get_vocab().values())
        self._kind = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end_id = eos_id
        self._by_word = by_word
        self._known = {}
        self._divider = np.frombuffer(self._ask(_WORD_SEPARATOR), self._kind)
        sample_text = b" One, two\nthree\t 4 "
        if by_word and self._ask(sample_text) != b"".join(
            map(self._ask, sample_text.split())
        ):
            raise ValueError("this tokenizer does not encode words on their own")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with an EOS token after each text, and the text boundaries."""
        if self._by_word:
            words = Words.of(texts, _WHITESPACE_TO_SPACE)
            dict_encoded = words.spelled().dictionary_encode()
            encodings = pa.array(
                self._recall(dict_encoded.dictionary), pa.large_binary()
            )
            ids, bounds = unpack_buffers(
                encodings.take(dict_encoded.indices), self._kind
            )
            bounds = bounds[words.bounds]
        else:
            encodings = [
                self._ask(text) for text in texts.cast(pa.binary()).to_pylist()
            ]
            ids, bounds = unpack_buffers(
                pa.array(encodings, pa.large_binary()), self._kind
            )
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _recall(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, words))
        cache_misses = [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            batch = [words[index] for index in indices]
            for index, word, encoding in zip(
                indices, batch, self._ask_together(batch), strict=True
            ):
                encodings[index] = encoding
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[word] = encoding
        return encodings

    def _ask_together(self, words: list[bytes]) -> list[bytes]:
        """Tokenize a batch of words in a single call to reduce overhead.

        Falls back to one call per word unless the separator is a single token found in no word.
        """
        encoded = self._ask(_WORD_SEPARATOR.join(words))
        split_offsets = np.flatnonzero(
            np.isin(np.frombuffer(encoded, self._kind), self._divider)
        )
        if len(self._divider) != 1 or len(split_offsets) != len(words) - 1:
            return list(map(self._ask, words))
        id_bytes = self._kind.itemsize
        split_offsets = [-id_bytes, *(id_bytes * split_offsets).tolist(), len(encoded)]
        return [
            encoded[start + id_bytes : end] for start, end in pairwise(split_offsets)
        ]

    def _ask(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self._kind).tobytes()
