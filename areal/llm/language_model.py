"""Distributed training and text scoring for the maximum-entropy language model."""

import math
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from areal.llm.arrays import (
    lengths_to_offsets,
    pack,
    row_sums,
    find_run_starts,
    unpack_buffers,
)
from areal.llm.maxent import CONTEXTS, Classes, MaxEnt, EncodedTokens, Tokens
from areal.llm.stages import (
    configure_arrow_batch_size,
    tree_reduce_arrays,
    broadcast_model,
    stored,
    stored_meanwhile,
)
from areal.llm.tally import MESSAGE_SCHEMA, SHARD_BYTES, ShardedCounter, shard_count
from areal.llm.texts import chunk_slices, iter_chunks, select_id_and_text
from areal.sources.tables import spread

SMOOTHING = 0.1

_CHUNKS_PER_COUNT = 32
_AVERAGING_BATCH_SIZE = 1 << 15
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary and total training token count.

    `vocabulary` holds the `count` and ID (`number`) of every training `word`. The network has 17 MB
    of weights, plus one entry per distinct (suffix, count) pair. The optional `kept_texts` holds
    the `doc_id` and word IDs (`numbers`) of every training text.
    """

    vocabulary: DataFrame
    train_tokens: int
    network: MaxEnt
    kept_texts: DataFrame | None = None


def fit_language_model(
    docs: DataFrame,
    contexts=CONTEXTS,
    num_steps: int = 3,
    learning_rate: float = 1.0,
    keep_texts: bool = False,
) -> LanguageModel:
    """Build a vocabulary from `docs` and train the model for one epoch.

    Documents are hashed into `num_steps` buckets, one per step. In each step, every task runs
    gradient descent on its partition from the current weights, and the updates are averaged
    (McDonald, Hall and Mann, 2010). The weights therefore depend slightly on partitioning; the
    counts do not. Words are identified by 64-bit hashes. Rows are not deduplicated. If `docs` is
    empty, every word is out of vocabulary.

    With `keep_texts`, the encoded texts stay in the shared directory until the application ends, so
    that `score_texts` can score them without tokenizing, shuffling and encoding them again.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = spread(select_id_and_text(docs))
    counts = texts.select("text").mapInArrow(
        _count_words, "word long, ending int, count long"
    )
    vocabulary, classes = _build_vocabulary(counts)
    train_tokens = int(np.diff(classes.bounds).astype(np.int64) @ classes.counts)
    id_dtype = _word_id_dtype(classes)

    def pack_word_ids(tokens: EncodedTokens) -> pa.Table:
        return pa.table(
            {"numbers": pack(tokens.numbers.astype(id_dtype), tokens.bounds)}
        )

    schema = "doc_id long, numbers binary"
    encoded_df = _map_encoded_tokens(
        texts, vocabulary, train_tokens, pack_word_ids, schema, SHARD_BYTES
    )
    network = MaxEnt.untrained(classes, contexts)
    bucket = pmod(xxhash64("doc_id"), lit(num_steps))
    with (
        nullcontext(stored(encoded_df)[0])
        if keep_texts
        else stored_meanwhile(encoded_df)
    ) as stored_df:
        train_df = spread(stored_df).coalesce(max(texts.rdd.getNumPartitions(), 1))
        for step in range(num_steps):
            step_df = train_df.where(bucket == step).select("numbers")
            network.weights[:] += _compute_mean_weight_update(
                step_df, network, learning_rate / math.sqrt(step + 1)
            )
    return LanguageModel(
        vocabulary, train_tokens, network, stored_df if keep_texts else None
    )


def score_texts(
    model: LanguageModel,
    docs: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    with_kept: bool = False,
) -> DataFrame:
    """Return the `doc_id`, `n_tokens`, `n_known` and total log10 probability of each text.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; a
    null or blank text has only that token. `score` comes from the model and `base_score` from the
    smoothed unigram baseline. Rows are scored independently, even if they share an ID. `with_kept`
    also scores the model's `kept_texts`, as if they were additional rows of `docs`.
    """
    if with_kept and model.kept_texts is None:
        raise ValueError("the model was fitted without keep_texts")
    network_broadcast = broadcast_model(docs.sparkSession, model.network)

    def score(tokens: EncodedTokens) -> pa.Table:
        return _score_tokens(network_broadcast.value, tokens)

    def score_training_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, tokens in _unpack_training_batches(
            batches, network_broadcast.value.classes
        ):
            yield from score(tokens).add_column(
                0, "doc_id", rows["doc_id"]
            ).to_batches()

    texts = select_id_and_text(docs)
    scores = _map_encoded_tokens(
        texts, model.vocabulary, model.train_tokens, score, _SCORE_SCHEMA, shard_bytes
    )
    if not with_kept:
        return scores
    return (
        spread(model.kept_texts)
        .mapInArrow(score_training_batches, _SCORE_SCHEMA)
        .unionByName(scores)
    )


def _build_vocabulary(counts: DataFrame) -> tuple[DataFrame, Classes]:
    """Aggregate counts and assign word IDs from 1, so words with the same suffix share classes."""
    words = (
        counts.groupBy("word")
        .agg(F.min("ending"), F.sum("count"))
        .toDF(*counts.columns)
    )
    words = words.orderBy("ending", "count", "word")
    words, _ = stored(words.withColumn("place", monotonically_increasing_id()))
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    runs = words.groupBy(partition_id.alias("part"), "ending", "count").agg(
        count("*").alias("words")
    )
    runs = runs.toArrow().sort_by(
        [(name, "ascending") for name in ("part", "ending", "count")]
    )
    partition_ids, suffixes, word_counts, run_lengths = (
        column.to_numpy() for column in runs.columns
    )

    partition_offsets = lit(
        1 + lengths_to_offsets(np.bincount(partition_ids, run_lengths).astype(np.int64))
    )
    word_id = get(partition_offsets, partition_id) + col("place") % (1 << _ROW_BITS)
    vocabulary = words.withColumn("number", word_id).drop("place")
    return vocabulary, Classes.of(run_lengths, suffixes, word_counts, SMOOTHING)


def _word_id_dtype(classes: Classes) -> np.dtype:
    return np.min_scalar_type(int(classes.bounds[-1]))


def _unpack_training_batches(
    batches: Iterator[pa.RecordBatch], classes: Classes
) -> Iterator[tuple[pa.RecordBatch, EncodedTokens]]:
    """Yield chunks of stored training rows with their encoded tokens.

    All training words are in the vocabulary, so their suffixes can be looked up by word ID.
    """
    for batch in batches:
        for row_slice in chunk_slices(batch["numbers"]):
            word_ids, offsets = unpack_buffers(
                batch["numbers"][row_slice], _word_id_dtype(classes)
            )
            yield batch[row_slice], EncodedTokens(
                word_ids, classes.endings[classes.runs(word_ids)], offsets
            )


def _map_encoded_tokens(
    texts: DataFrame,
    vocabulary: DataFrame,
    train_tokens: int,
    transform: Callable[[EncodedTokens], pa.Table],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Encode each text as word IDs and return its `doc_id` with the output of `transform`."""
    counter = ShardedCounter(
        max(shard_count(texts, shard_bytes), train_tokens // shard_bytes)
    )

    def emit_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["word"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            word_ids = batch["number"].to_numpy()[order]
            yield from counter.messages(None, keys[order], word_ids).to_batches()

    def build_lookup_requests(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = [
            Tokens.hashes_in(chunk["text"]) for chunk in iter_chunks(rows.to_batches())
        ]
        hashes = np.concatenate(hashes)
        hashes.sort()
        keys = hashes[find_run_starts(hashes)]
        return keys, np.zeros(len(keys), np.int64)

    def encode_and_transform(rows: pa.Table, responses: pa.Table) -> pa.Table:
        token_chunks = [
            Tokens.of(chunk["text"]) for chunk in iter_chunks(rows.to_batches())
        ]
        word_ids = counter.totals(
            responses, np.concatenate([tokens.hashes for tokens in token_chunks])
        )
        word_ids = np.split(
            word_ids, np.cumsum([len(tokens.hashes) for tokens in token_chunks])[:-1]
        )
        results = (
            transform(EncodedTokens(chunk_word_ids, tokens.endings, tokens.bounds))
            for tokens, chunk_word_ids in zip(token_chunks, word_ids, strict=True)
        )
        return pa.concat_tables(results).add_column(0, "doc_id", rows["doc_id"])

    # Each word's ID is emitted once and lookup requests add zero, so its total equals its ID.
    vocabulary_messages = vocabulary.select("word", "number").mapInArrow(
        emit_vocabulary, MESSAGE_SCHEMA
    )
    return counter.exchange(
        texts,
        build_lookup_requests,
        encode_and_transform,
        schema,
        known=vocabulary_messages,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in batched(iter_chunks(batches), _CHUNKS_PER_COUNT):
        token_chunks = [Tokens.of(chunk["text"]) for chunk in chunks]
        codes, word_hashes = pd.factorize(
            np.concatenate([tokens.hashes for tokens in token_chunks])
        )
        suffixes = np.empty(len(word_hashes), np.int32)
        suffixes[codes] = np.concatenate([tokens.endings for tokens in token_chunks])
        counts = {
            "word": word_hashes.view(np.int64),
            "ending": suffixes,
            "count": np.bincount(codes),
        }
        yield pa.record_batch(counts)


def _compute_mean_weight_update(
    encoded_df: DataFrame, network: MaxEnt, learning_rate: float
) -> np.ndarray:
    """Train on each partition and return the mean update, weighted by token count."""
    network_broadcast = broadcast_model(encoded_df.sparkSession, network)

    # Updates are serialized as float16 rows, with the log token count in the last column.
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial_network = network_broadcast.value
        num_tokens = 1
        state = initial_network.weights.astype(np.complex64)
        for _, tokens in _unpack_training_batches(batches, initial_network.classes):
            initial_network.descend(state, tokens, learning_rate)
            num_tokens += len(tokens.numbers)
        update = (
            (state.real - initial_network.weights)
            .astype(np.float16)
            .reshape(-1, _AVERAGING_BATCH_SIZE)
        )
        return np.column_stack(
            [update, np.full(len(update), math.log(num_tokens), np.float16)]
        )

    def average_updates(updates: np.ndarray) -> np.ndarray:
        token_counts = np.exp(updates[:, 0, -1].astype(np.float32))
        mean = np.empty_like(updates[0])
        fractions = token_counts / token_counts.sum()
        for row in range(len(mean)):
            mean[row] = sum(
                update[row] * fraction for update, fraction in zip(updates, fractions)
            )
        mean[:, -1] = np.log(token_counts.sum())
        return mean

    mean_update = tree_reduce_arrays(encoded_df, train_partition, average_updates)
    network_broadcast.destroy()
    return mean_update[:, :-1].reshape(network.weights.shape)


def _score_tokens(network: MaxEnt, tokens: EncodedTokens) -> pa.Table:
    counts = network.classes.counts
    run_indices = network.classes.runs(tokens.numbers)
    unigram_log_probs = np.log10((counts + SMOOTHING) / network.classes.mass[-1])
    return pa.table(
        {
            "n_tokens": np.diff(tokens.bounds),
            "n_known": row_sums((counts > 0)[run_indices], tokens.bounds),
            "base_score": row_sums(unigram_log_probs[run_indices], tokens.bounds),
            "score": row_sums(network.log_probabilities(tokens), tokens.bounds)
            / math.log(10),
        }
    )
