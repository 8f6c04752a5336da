"""Toxicity scoring for deobfuscated text.

Toxicity typically comes from a few words in a text, and labels are scarce. The classifier therefore
first learns a lexicon of words and prefixes that occur in toxic examples more often than expected
by chance. A logistic regression then maps a text's lexicon hits and word count to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    posexplode,
    xxhash64,
)

from areal.functions.columns import ColumnOrName
from areal.llm.arrays import mix64, owners, row_sums
from areal.llm.deobfuscation import (
    NUM_NGRAMS,
    Restorer,
    build_character_classes,
    count_ngrams,
)
from areal.llm.stages import (
    configure_arrow_batch_size,
    tree_reduce_arrays,
    broadcast_model,
    stored,
)
from areal.llm.texts import (
    ALPHANUMERIC,
    Words,
    chunk_slices,
    iter_chunks,
    hash_ngrams,
    select_id_and_text,
    sanitize_text,
)
from areal.operators.lookup import repartition_for_compute
from areal.sources.tables import spread

MAX_EXAMPLES = 20_000
LEXICON_SIZE = 200_000

_PREFIX_BYTES = (4, 5, 6, 7)
# Expected toxic fraction of texts containing a toxic word, and prior log odds that a word is toxic.
_TOXIC_PURITY = 0.9
_TOXIC_LOG_ODDS = -8.0
_MAX_VOTES = 6
_NUM_MIN_HASHES = 3
_DECODE_CHUNK_BYTES = 384 << 10
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the coefficients of a logistic regression over its hits.

    `weights` has one entry per `lexicon` feature, plus a trailing zero for unknown features.
    """

    restorer: Restorer
    lexicon: pd.Index
    weights: np.ndarray
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, using the maximum feature weight per word."""
        words = Words.of(self.restorer.restore(texts), ALPHANUMERIC)
        word_codes, feature_hashes = _features(words)
        weights = self.weights[
            self.lexicon.get_indexer(feature_hashes.ravel())
        ].reshape(feature_hashes.shape)
        hits = row_sums(weights.max(axis=1)[word_codes], words.bounds)
        return _sigmoid(
            (_build_design_matrix(hits, words.counts) * self.coefficients).sum(axis=1)
        )


@dataclass(frozen=True)
class _Votes:
    """Vote counts per (example, feature) pair. `of_words` maps each word to its pairs' indices."""

    features: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    of_words: np.ndarray


def fit_deobfuscator(docs: DataFrame) -> Restorer:
    """Fit the deobfuscator's character language model on all of `docs`. No labels are required."""
    configure_arrow_batch_size(docs.sparkSession)
    char_classes = docs.sparkSession.sparkContext.broadcast(build_character_classes())

    def count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_NGRAMS, np.int64)
        for chunk in iter_chunks(batches):
            counts += count_ngrams(chunk["text"], char_classes.value)
        return counts

    texts = spread(docs.select(sanitize_text().alias("text")))
    return Restorer.from_counts(
        tree_reduce_arrays(texts, count_partition_ngrams), char_classes.value
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on `labels` (`doc_id`, `toxic`) for up to `max_examples` documents, sampled by hash.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
    Near-duplicate examples are counted once. Without toxic examples, every text scores below 0.5.
    """
    restorer = fit_deobfuscator(docs)
    examples = _sample_training_examples(
        select_id_and_text(docs), labels, restorer, max_examples
    )
    partial_counts = examples.mapInArrow(
        _count_votes, "feature long, toxic long, clean long"
    )
    counts, _ = stored(
        partial_counts.groupBy("feature")
        .sum("toxic", "clean")
        .toDF(*partial_counts.columns)
    )
    toxic, clean = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = min((toxic + 1) / (toxic + clean + 2), _TOXIC_PURITY - 0.1)

    log_odds = _toxic_log_odds(
        col("toxic"), greatest(col("clean") - 1, lit(0)), base_rate
    )
    candidates = counts.where(log_odds > _TOXIC_LOG_ODDS / 2).orderBy(
        log_odds.desc(), "feature"
    )
    features, toxic, clean = (
        column.to_numpy() for column in candidates.limit(LEXICON_SIZE).toArrow()
    )
    lexicon = pd.Index(features.view(np.uint64))
    toxic, clean = np.append(toxic, 0), np.append(clean, 0)

    # Leave-one-out: subtract each example's own votes so the regression treats it as unseen text.
    def compute_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], ALPHANUMERIC)
            votes = _extract_votes(words, chunk["toxic"].to_numpy())
            indices = lexicon.get_indexer(votes.features)
            weights = _compute_feature_weights(
                toxic[indices] - votes.toxic, clean[indices] - votes.clean, base_rate
            )
            hits = row_sums(weights[votes.of_words].max(axis=1), words.bounds)
            yield pa.record_batch(
                {"toxic": chunk["toxic"], "hits": hits, "words": words.counts}
            )

    training_data = examples.mapInArrow(
        compute_hits, "toxic int, hits double, words long"
    ).toArrow()
    training_data = training_data.sort_by(
        [(name, "ascending") for name in training_data.column_names]
    )
    targets, hits, word_counts = (column.to_numpy() for column in training_data)
    coefficients = _fit_logistic_regression(
        _build_design_matrix(hits, word_counts), targets
    )
    return ToxicityModel(
        restorer,
        lexicon,
        _compute_feature_weights(toxic, clean, base_rate),
        coefficients,
    )


def toxicity(
    spark: SparkSession, model: ToxicityModel, text: ColumnOrName = "text"
) -> Column:
    """Return the toxicity probability of the full text. Null is scored as an empty string."""
    broadcast_classifier = broadcast_model(spark, model)

    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in chunk_slices(texts, _DECODE_CHUNK_BYTES):
            scores[rows] = broadcast_classifier.value.scores(texts[rows])
        return pa.array(scores)

    return arrow_udf(score, "double")(sanitize_text(text))


def deobfuscate_text(
    spark: SparkSession, restorer: Restorer, text: ColumnOrName = "text"
) -> Column:
    """Return the deobfuscated text used as classifier input. Null becomes an empty string."""
    broadcast_restorer = broadcast_model(spark, restorer)

    def restore(texts: pa.Array) -> pa.Array:
        chunks = [
            broadcast_restorer.value.restore(texts[rows])
            for rows in chunk_slices(texts, _DECODE_CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return arrow_udf(restore, "string")(sanitize_text(text))


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, restorer: Restorer, max_examples: int
) -> DataFrame:
    """Return a sample of deobfuscated `text` and `toxic` labels, with near-duplicates removed.

    Without deduplication, many copies of one toxic text would make all of its words look toxic.
    """
    broadcast_restorer = broadcast_model(texts.sparkSession, restorer)
    minhash_cols = [f"sketch{i}" for i in range(_NUM_MIN_HASHES)]

    def deobfuscate_and_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _DECODE_CHUNK_BYTES):
            deobfuscated = broadcast_restorer.value.restore(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "toxic": chunk["toxic"],
                "text": deobfuscated,
            }
            yield pa.record_batch(
                columns
                | dict(zip(minhash_cols, _min_hashes(deobfuscated), strict=True))
            )

    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    valid_labels = doc_labels.where("toxic IN (0, 1)").join(texts, "doc_id", "semi")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    schema = "doc_id long, toxic int, text string, " + ", ".join(
        f"{name} long" for name in minhash_cols
    )
    sampled_docs = spread(texts).join(broadcast(sampled_labels), "doc_id")
    examples, _ = stored(sampled_docs.mapInArrow(deobfuscate_and_hash, schema))
    minhashes = examples.select("doc_id", "toxic", posexplode(array(*minhash_cols)))
    bucket_min_ids = minhashes.groupBy("toxic", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().where(col("count") >= _NUM_MIN_HASHES)
    )
    deduplicated = examples.join(broadcast(canonical_ids), "doc_id", "semi")
    return repartition_for_compute(deduplicated, "doc_id").select("toxic", "text")


def _min_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the MinHash of each text's word trigrams, one array per hash function."""
    words = Words.of(texts, ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = owners(words.counts)
    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    unigram_starts = np.flatnonzero(words.counts[text_indices] < 3)
    shingles = np.append(hash_ngrams(hashes, 3)[trigram_starts], hashes[unigram_starts])
    for _ in range(_NUM_MIN_HASHES):
        shingles = mix64(shingles)
        minhashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            minhashes,
            text_indices[np.append(trigram_starts, unigram_starts)],
            shingles.view(np.int64),
        )
        yield minhashes


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the words and return their codes and a row of feature hashes per distinct word."""
    word_codes, hashes = pd.factorize(words.hashes())
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[word_codes] = np.arange(len(word_codes))
    starts = words.starts[word_indices]
    lengths = (words.ends - words.starts)[word_indices]
    prefix_hashes = (
        np.where(
            lengths < size, hashes, ~words.hash_bytes(starts, np.minimum(lengths, size))
        )
        for size in _PREFIX_BYTES
    )
    return word_codes, np.column_stack([hashes, *prefix_hashes])


def _extract_votes(words: Words, labels: np.ndarray) -> _Votes:
    """Count the distinct words with each feature in each example, capped at `_MAX_VOTES`.

    This lets a prefix shared by many words in a toxic text be learned from few examples.
    """
    word_codes, feature_hashes = _features(words)
    word_example_codes, word_example_keys = pd.factorize(
        word_codes * len(labels) + owners(words.counts)
    )
    word_indices, example_indices = np.divmod(word_example_keys, len(labels))
    feature_codes, features = pd.factorize(feature_hashes.ravel())
    vote_keys = (
        feature_codes.reshape(feature_hashes.shape)[word_indices] * len(labels)
        + example_indices[:, None]
    )
    vote_codes, distinct_vote_keys = pd.factorize(vote_keys.ravel())
    feature_indices, example_indices = np.divmod(distinct_vote_keys, len(labels))
    votes = np.minimum(np.bincount(vote_codes), _MAX_VOTES)
    vote_labels = labels[example_indices]
    word_vote_indices = vote_codes.reshape(vote_keys.shape)[word_example_codes]
    return _Votes(
        features[feature_indices],
        votes * vote_labels,
        votes * (1 - vote_labels),
        word_vote_indices,
    )


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        votes = _extract_votes(
            Words.of(chunk["text"], ALPHANUMERIC), chunk["toxic"].to_numpy()
        )
        feature_codes, features = pd.factorize(votes.features.view(np.int64))
        toxic, clean = (
            np.bincount(feature_codes, n).astype(int)
            for n in (votes.toxic, votes.clean)
        )
        yield pa.record_batch({"feature": features, "toxic": toxic, "clean": clean})


def _toxic_log_odds(toxic, clean, base_rate: float):
    """Return the log odds that a feature is toxic. `base_rate` is the toxic share of all votes."""
    toxic_ratio = _TOXIC_PURITY / base_rate
    clean_ratio = (1 - _TOXIC_PURITY) / (1 - base_rate)
    return (
        toxic * math.log(toxic_ratio) + clean * math.log(clean_ratio) + _TOXIC_LOG_ODDS
    )


def _compute_feature_weights(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    toxic = np.maximum(toxic, 0)
    clean = np.maximum(clean, 0)
    purity = toxic / np.maximum(toxic + clean, 1)
    return _sigmoid(_toxic_log_odds(toxic, clean, base_rate)) * purity**2


def _build_design_matrix(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    density = 10 * np.sqrt(hits / (word_counts + 20))
    return np.column_stack([np.ones(len(hits)), np.log1p(hits), density])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, adding an empty text as a clean example."""
    features = np.vstack([features, _build_design_matrix(np.zeros(1), np.zeros(1))])
    labels = np.append(labels, 0)
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        gradient = features.T @ (labels - probs) - _RIDGE_PENALTY * coefficients
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
