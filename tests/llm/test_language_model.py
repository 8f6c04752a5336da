import math
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from areal.llm import language_model
from areal.llm.language_model import fit_language_model, score_texts
from areal.llm.maxent import Classes, MaxEnt, EncodedTokens, Tokens
from areal.llm.queries import language_model_scores
from areal.llm.tally import shard_count
from tests.llm import plain
from tests.support.compare import assert_same_rows, index_by_key, collect_rows


@pytest.fixture(scope="module")
def patterned(table):
    """Return documents of `openN <random word> closeN` phrases and a model trained on them."""
    rng = random.Random(8)

    def sample_phrase():
        kind = rng.randrange(5)
        return f"open{kind} w{rng.randrange(900)} close{kind}"

    docs = [(n, " ".join(sample_phrase() for _ in range(40))) for n in range(900)]
    return docs, fit_language_model(table(docs))


def test_learns_skipgram_and_bigram_features(table, patterned):
    texts = ["open1 w5 close1", "open1 w5 close2", "close1 w5 open1"]
    rows = index_by_key(
        score_texts(patterned[1], table(list(enumerate(texts)))), "doc_id"
    )
    assert rows[0]["score"] > rows[1]["score"] + 0.5 > rows[2]["score"] + 1
    assert rows[0]["base_score"] == pytest.approx(rows[2]["base_score"])


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(table):
    common = [" ".join(f"w{n}" for n in range(700))] * 60
    rare = ["lemon melon", "bacon onion", "baron w1 salon", "heron w1 lagoon"] * 40
    model = fit_language_model(table(list(enumerate(common + rare))))
    texts = ["lemon melon", "lemon onion", "bacon melon"]
    texts += ["baron w2 salon", "baron w2 lagoon", "heron w2 salon"]
    rows = index_by_key(score_texts(model, table(list(enumerate(texts)))), "doc_id")
    for seen, swapped in ((0, 1), (0, 2), (3, 4), (3, 5)):
        assert rows[seen]["base_score"] == pytest.approx(rows[swapped]["base_score"])
        assert rows[seen]["score"] > rows[swapped]["score"] + 0.2


def test_probabilities_sum_to_one_over_vocabulary_eos_and_unknown(patterned):
    docs, model = patterned
    words = sorted({word for _, text in docs for word in text.split()})
    tokens = Tokens.of(
        pa.array([f"open1 w5 {word}" for word in [*words, "", "unheard"]])
    )
    vocab = {row.word: row.number for row in model.vocabulary.collect()}
    token_ids = np.array(
        [vocab.get(word, 0) for word in tokens.hashes.view(np.int64).tolist()]
    )
    log_probs = model.network.log_probabilities(
        EncodedTokens(token_ids, tokens.endings, tokens.bounds)
    )
    assert np.exp(log_probs[tokens.bounds[:-1] + 2]).sum() == pytest.approx(1, abs=1e-5)


def test_class_reuses_parent_mass_and_interpolates_only_midpoint():
    classes = Classes.of(np.array([7]), np.array([1]), np.array([0]), 0.1)
    with patch.object(np, "interp", wraps=np.interp) as interp_spy:
        levels = list(classes.choices(np.arange(8)))
    assert sum(len(call.args[0]) for call in interp_spy.call_args_list) == 2 * 7
    for (_, _, prior, is_upper), bit in zip(levels, (4, 2, 1), strict=True):
        assert is_upper.tolist() == [bool(token_id & bit) for token_id in range(8)]
        assert prior == pytest.approx(0, abs=1e-6)


def test_step_size_decays_with_cumulative_count_and_is_damped_by_in_batch_count():
    classes = Classes.of(np.array([1]), np.array([1]), np.array([0]), 0.1)
    network = MaxEnt.untrained(classes)
    ones = np.ones(9, np.int64)
    state = network.weights.astype(np.complex64)
    weight = 0
    for n_seen in (9, 18):
        network.descend(state, EncodedTokens(ones, ones, np.arange(10)), 0.5)
        weight += (
            9 / (1 + math.exp(5 * weight)) / (math.sqrt(n_seen + 16) / 0.5 + 5 / 4 * 9)
        )
        assert state[state != 0].tolist() == pytest.approx([weight + n_seen * 1j] * 5)


@pytest.mark.parametrize("trained", [slice(0), slice(3, None, 1)])
def test_edge_case_rows(table, odd_docs, trained):
    model = fit_language_model(table(odd_docs[trained]))
    docs = [*odd_docs, (1, "THE unheard ID")]
    rows = collect_rows(score_texts(model, table(docs), shard_bytes=50_000))
    assert all(-math.inf < row.pop("score") <= 0 for row in rows)
    rows = [row | {"train_tokens": model.train_tokens} for row in rows]
    assert_same_rows(
        rows, plain.unigram_scores(docs, odd_docs[trained]), ["base_score"]
    )
    assert score_texts(model, table([])).count() == 0


@pytest.mark.parametrize("trained", [slice(0), slice(None)])
def test_retained_training_texts_score_same_as_explicit_input(table, odd_docs, trained):
    model = fit_language_model(table(odd_docs[trained]), keep_texts=True)
    extra_docs = [(1, "THE unheard ID"), (906, "a row that comes twice")]
    expected = collect_rows(score_texts(model, table(odd_docs[trained] + extra_docs)))
    rows = collect_rows(score_texts(model, table(extra_docs), with_kept=True))
    assert_same_rows(rows, expected, ["base_score", "score"])


def test_scoring_retained_texts_requires_keep_texts(table, patterned):
    with pytest.raises(ValueError, match="keep_texts"):
        score_texts(patterned[1], table([]), with_kept=True)


def test_every_text_is_scored_but_encoded_only_once(spark, table, tmp_path):
    docs = [(n, f"w{n % 7} w{n}") for n in range(60)] + [
        (None, "no id"),
        (3, "w3 w3"),
        (4, None),
    ]
    table(docs).write.parquet(f"{tmp_path}/documents.parquet")
    with patch.object(
        language_model, "shard_count", wraps=shard_count
    ) as shard_count_spy:
        assert len(language_model_scores(spark, str(tmp_path)).collect()) == len(docs)
    assert sum(call.args[0].count() for call in shard_count_spy.call_args_list) == len(
        docs
    )


def test_token_log_probability_sums_branch_decisions_regardless_of_order():
    rng = np.random.default_rng(5)
    counts = np.array([1, 9000, 2, 40, 700])
    classes = Classes.of(np.array([3000, 1, 500, 60, 4]), np.arange(5), counts, 0.1)
    network = MaxEnt.untrained(classes)
    network.weights[:] = rng.normal(0, 30, len(network.weights))
    token_ids = np.where(rng.random(70_000) < 0.3, 3001, rng.integers(0, 3566, 70_000))
    tokens = EncodedTokens(token_ids, token_ids % 11, np.array([0, 1, 3, 500, 70_000]))

    features = network._features(tokens)
    expected = np.zeros(len(token_ids))
    for positions, node_keys, prior, is_upper in classes.choices(token_ids):
        logits = prior + network.weights[features[:, positions] * node_keys >> 42].sum(
            axis=0
        )
        expected[positions] -= np.logaddexp(
            0, np.where(is_upper, -logits, logits), dtype=np.float64
        )
    np.testing.assert_allclose(network.log_probabilities(tokens), expected, atol=1e-6)


def test_corpus_scores_beat_unigram_baseline_and_baseline_matches_reference(
    spark, corpus
):
    rows = collect_rows(language_model_scores(spark, corpus.path))
    assert all(
        row["held_out"] == (plain.assign_fold(row["doc_id"], 10) == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.pop("held_out")]
    gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert gain / sum(row["n_tokens"] for row in held_out_rows) > 0.1

    train_docs = [doc for doc in corpus.docs if plain.assign_fold(doc[0], 10)]
    rows = [
        {name: value for name, value in row.items() if name != "score"} for row in rows
    ]
    assert_same_rows(
        rows, plain.unigram_scores(corpus.docs, train_docs), ["base_score"]
    )
