import random

import pytest

from areal.llm.decontamination import detect_contamination
from areal.llm.queries import benchmark_contamination
from tests.llm import plain
from tests.support.compare import assert_same_rows, index_by_key


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_detects_13_word_overlap_but_not_12(table):
    items = [(7, make_numbered_words(0, 40))]
    docs = [
        (
            1,
            f"one two {make_numbered_words(5, 18).upper()}, three; {make_numbered_words(20, 40).replace(' ', '-')}",
        ),
        (2, f"{make_numbered_words(0, 12)} gap {make_numbered_words(12, 24)}"),
        (3, f"{make_numbered_words(0, 13)} {make_numbered_words(100, 347)}"),
        (4, f"{make_numbered_words(0, 13)} {make_numbered_words(100, 348)}"),
    ]
    rows = index_by_key(
        detect_contamination(table(docs), table(items, "item_id")), "doc_id"
    )
    assert rows[1]["spans"] == [{"start": 2, "end": 15}, {"start": 16, "end": 36}]
    actual = [
        (rows[n]["n_hit"], rows[n]["item_ids"], rows[n]["contaminated"])
        for n in (2, 3, 4)
    ]
    assert actual == [(0, [], False), (13, [7], True), (13, [7], False)]


@pytest.mark.parametrize("vocabulary", ["ab", "abcdefgh"])
def test_detects_variable_length_items_in_repetitive_texts(table, vocabulary):
    rng = random.Random(4)
    items = [(n, " ".join(rng.choices(vocabulary, k=n % 30))) for n in range(60)]
    items = items[7:30] if vocabulary == "ab" else items

    def sample_passage():
        return rng.choice(items)[1][2 * rng.randrange(4) :][: 2 * rng.randrange(30)]

    docs = [(n, " ".join(sample_passage() for _ in range(n % 6))) for n in range(300)]
    result_df = detect_contamination(table(docs), table(items, "item_id")).drop("spans")
    assert_same_rows(result_df, plain.contamination(docs, items))


def test_edge_case_rows(table, odd_docs):
    items = [
        (1, None),
        (2, "?!"),
        (3, "comes twice"),
        (3, "comes twice"),
        (None, "without an ID"),
    ]
    items += [(4, "漢字 😀"), (5, odd_docs[4][1][-500:])]
    for docs, benchmark in ((odd_docs, items), (odd_docs, []), ([], items)):
        result_df = detect_contamination(table(docs), table(benchmark, "item_id")).drop(
            "spans"
        )
        assert_same_rows(result_df, plain.contamination(docs, benchmark))


def test_corpus_matches_reference(spark, corpus):
    expected = list(
        plain.contamination(corpus.docs, corpus.rows("benchmark", "item_id", "text"))
    )
    for row in expected:
        item_ids = sorted(map(str, row.pop("item_ids")))
        row |= {
            "n_items": len(item_ids),
            "items_sha256": plain.sha256(",".join(item_ids)),
        }
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_contamination(spark, corpus.path), expected)
