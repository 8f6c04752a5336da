"""The insults and their obfuscated variants in this file are synthetic test data."""

import random

import pyarrow as pa
import pytest

from areal.llm.deobfuscation import Restorer, build_character_classes, count_ngrams
from areal.llm.queries import fit_on_training_labels, toxicity_scores
from areal.llm.toxicity import fit_toxicity, deobfuscate_text, toxicity
from tests.llm import plain
from tests.support.compare import index_by_key

CLEAN_WORDS = "you are a good letter writer and i will see the little book in room number soon".split()
INSULTS = ["idiot", "loser", "worthless", "stupid"]


@pytest.fixture(scope="module")
def examples():
    """Return (doc_id, text, toxic) tuples in which every fifth text contains three insults."""
    rng, rows = random.Random(9), []
    for doc_id in range(300):
        words = rng.choices(CLEAN_WORDS, k=rng.randrange(10, 80))
        words += rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else []
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))), int(doc_id % 5 == 0))
        )
    return rows


@pytest.fixture(scope="module")
def restore(examples):
    char_classes = build_character_classes()
    counts = count_ngrams(pa.array([text for _, text, _ in examples]), char_classes)
    restorer = Restorer.from_counts(counts, char_classes)
    return lambda *texts: restorer.restore(pa.array(texts)).to_pylist()


OBFUSCATION_CASES = {
    "you 1d10t!": "you idiot!",
    "a 1o$3r, a $tup!d one": "a loser, a stupid one",
    "WORTHLE55": "worthless",
    "st*pid lоsеr": "stupid loser",
    "you s t u p i d writer": "you stupid writer",
    "a l-o-s-e-r.": "a loser.",
    "i . d . 1 . 0 . t": "idiot",
    "stu.pid id\u200biot": "stupid idiot",
    "stuuuuupid worthlessssss iddiot": "stupid worthless idiot",
    "goooood 1itt1e letter": "good little letter",
    "see room number 101, good-book!!!": "see room number 101, good-book!",
    "": "",
}


def test_restores_obfuscated_text_and_preserves_plain_text(restore):
    assert restore(*OBFUSCATION_CASES) == list(OBFUSCATION_CASES.values())
    assert [restore(text)[0] for text in OBFUSCATION_CASES] == list(
        OBFUSCATION_CASES.values()
    )


def test_fully_ambiguous_text_is_decoded_completely(restore):
    assert restore("1d10t " * 5000) == ["idiot " * 5000]
    assert restore(f"stu{'u' * 200}pid " * 20) == ["stupid " * 20]


def test_long_run_without_unambiguous_boundary_is_not_split(restore):
    elongated = [
        f"stu{'u' * repeats}pid" for repeats in (*range(250, 260), 600, 20_000)
    ]
    assert set(restore(*elongated)) == {"stupid"}
    assert set(
        restore(*(f"wo{'o' * repeats}r7h1e55" for repeats in range(245, 260)))
    ) == {"worthless"}


def test_high_cost_run_does_not_affect_its_suffix_or_other_runs(restore):
    short_text, long_text = ("qz." * repeats + "5tup1d" for repeats in (5, 4000))
    assert {text[-9:] for text in restore(long_text, long_text)} == {
        restore(short_text)[0][-9:]
    }


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(row[0], row[2]) for row in rows], "doc_id long, toxic int"
    )


def test_scores_obfuscated_insults_and_edge_case_rows(spark, table, examples, odd_docs):
    near_duplicates = [
        (1000 + n, f"{examples[0][1]} bystander {n}", 1) for n in range(100)
    ]
    edge_case_labels = [
        (None, None, 1),
        (900, None, None),
        (5, None, 0),
        (5000, None, 1),
    ]
    label_rows = [*examples, *near_duplicates, *edge_case_labels]
    model = fit_toxicity(
        table([*examples, *near_duplicates, *odd_docs]),
        make_labels_df(spark, label_rows),
    )

    toxic_docs = [(1, "you are a 5tup1d l o s e r and w0rthlessss")]
    toxic_docs.append((2, "book " * 9000 + "1diot " * 500))
    docs = table(
        [*toxic_docs, *odd_docs, (3, "a bystander and a bystander and a bystander")]
    )
    scores = docs.select("doc_id", toxicity(spark, model)).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [1, 2]
    texts = dict(
        docs.select("doc_id", deobfuscate_text(spark, model.restorer)).collect()
    )
    assert (texts[1], texts[900]) == ("you are a stupid loser and worthless", "")


def test_held_out_labels_do_not_leak_into_training(spark, table, examples):
    held_out = [row for row in examples if plain.assign_fold(row[0], 5) == 0]
    model = fit_on_training_labels(table(examples), make_labels_df(spark, held_out))
    assert not len(model.lexicon)
    assert model.scores(pa.array([text for _, text, _ in examples])).max() < 0.5


@pytest.mark.parametrize(("size", "least"), [("corpus", 0.8), ("large_corpus", 0.93)])
def test_held_out_f1_meets_threshold(spark, request, size, least):
    tables = request.getfixturevalue(size)
    rows = index_by_key(toxicity_scores(spark, tables.path), "doc_id")
    assert rows.keys() == dict(tables.docs).keys()
    assert all(
        row["held_out"] == (plain.assign_fold(doc_id, 5) == 0)
        for doc_id, row in rows.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows.values())
    labels = tables.rows("labels", "doc_id", "toxic")
    pairs = [
        (toxic, rows[doc_id]["predicted"])
        for doc_id, toxic in labels
        if rows[doc_id]["held_out"]
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least
