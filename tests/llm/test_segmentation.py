import math
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from areal.llm.pieces import load_vocabulary
from areal.llm.queries import PIECE_MODEL, segmentation_samples, tokenizer_path
from areal.llm.segmentation import decode_ids, sample_batch, sample_segmentations
from tests.support.compare import assert_same_rows, group_by_key, collect_rows


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file, alpha=0.15)


def sample(vocabulary, texts, num_samples):
    doc_ids = list(range(len(texts)))
    batch = pa.record_batch({"doc_id": doc_ids, "text": texts, "seed": doc_ids})
    return sample_batch(batch, vocabulary, num_samples).to_pylist()


def all_segmentations(processor, vocabulary, text):
    """Map every segmentation of the text, as a tuple of piece IDs, to its probability."""

    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from ((piece_id, *tail) for tail in segment(suffix[end:]))

    segmentations = segment(f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(vocabulary.weights[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_excess_sample_count_returns_each_segmentation_once(library, vocabulary):
    expected = all_segmentations(library, vocabulary, "the  cat.")
    rows = sample(vocabulary, ["the  cat."], len(expected) + 5)
    assert len(rows) == len(expected) > 50
    probs = {tuple(row["ids"]): math.exp(row["log_probability"]) for row in rows}
    assert probs == pytest.approx(expected)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_weights(library, vocabulary):
    probs = all_segmentations(library, vocabulary, "to be")
    trials = 20_000
    rows = sample(vocabulary, ["to be"] * trials, 3)
    sample_counts = Counter((row["sample"], tuple(row["ids"])) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row["ids"])] += math.exp(
            row["log_probability"] - row["log_inclusion"]
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for first_ids, p in probs.items() if first_ids != ids
        )
        assert sample_counts[0, ids] / trials == pytest.approx(prob, abs=0.012)
        assert sample_counts[1, ids] / trials == pytest.approx(
            second_draw_prob, abs=0.012
        )
        assert estimates[ids] / trials == pytest.approx(prob, abs=0.012)


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, table, odd_docs, model_file
):
    samples_df = sample_segmentations(table(odd_docs), model_file, samples=3)
    rows = collect_rows(samples_df.withColumn("text", decode_ids(spark, model_file)))
    assert Counter((row["doc_id"], row.pop("text")) for row in rows) == Counter(
        (doc_id, text or "")
        for doc_id, text in odd_docs
        for _ in range(3 if text else 1)
    ) - Counter([odd_docs[2]])
    assert all(row["round_trip"] for row in rows)
    repartitioned_df = table(odd_docs[::-1]).repartition(5)
    assert_same_rows(
        sample_segmentations(repartitioned_df, model_file, samples=3), rows
    )
    assert sample_segmentations(table([]), model_file).count() == 0


def test_decodes_edge_case_ids(spark, library, model_file):
    hello_ids = library.encode("Hello")
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, 2],),
        ([*hello_ids, None, 99_999],),
        ([3 + 0xC3],),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_ids(spark, model_file)
    )
    assert [text for text, in decoded_df.collect()] == [
        None,
        "",
        "Hello",
        "Hello ⁇  ⁇ ",
        "�",
    ]


def test_corpus_samples_are_distinct_and_round_trip(spark, corpus, library):
    rows_by_doc = group_by_key(
        collect_rows(segmentation_samples(spark, corpus.path)),
        lambda row: row["doc_id"],
    )
    for doc_id, text in corpus.docs:
        first, second = (row["ids"] for row in rows_by_doc.pop(doc_id))
        assert (
            first != second and library.decode(first) == library.decode(second) == text
        )
    assert not rows_by_doc
