import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from areal.llm.components import find_connected_components
from areal.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from areal.llm.prefixes import PrefixScheme
from areal.llm.queries import near_duplicates
from tests.llm import plain
from tests.support.compare import assert_same_rows, index_by_key


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
@pytest.mark.parametrize("limits", [(), (2, 6), (0, 0)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(percent, limits):
    rng = random.Random(6)
    scheme = PrefixScheme(percent, limits)
    sets = []
    for size in (1, 2, 4, 7, 8, 15, 16, 17, 31, 34, 60, 70, 130):
        base = rng.sample(range(300), size)
        for _ in range(12):
            added = rng.sample(range(400), rng.randrange(size // 4 + 1))
            sets.append(
                {*rng.sample(base, size - rng.randrange(size // 4 + 1)), *added}
            )
    counts = Counter(token for token_set in sets for token in token_set)

    def get_overlap_bounds(token_set):
        shared = [token for token in token_set if counts[token] > 1]
        tokens = np.array(shared, np.uint64)
        frequencies = np.array([counts[t] for t in shared])
        return dict(
            zip(*scheme.signatures(tokens, frequencies, len(token_set)), strict=True)
        )

    similar = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert len(similar) > 100
    for a, b in similar:
        left, right = get_overlap_bounds(a), get_overlap_bounds(b)
        assert max(min(left[s], right[s]) for s in left.keys() & right.keys()) >= len(
            a & b
        )


def test_connected_components_of_shuffled_chain_and_star_across_blocks(spark):
    chain = random.Random(12).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((700, leaf) for leaf in range(300, 700)),
        (801, 800),
        (800, 801),
    ]
    result_df = find_connected_components(
        spark.createDataFrame(edges, ["a", "b"]), len(edges), links_per_block=80
    )
    expected = [(n, 0 if n < 300 else 300) for n in range(701)] + [
        (800, 800),
        (801, 800),
    ]
    assert sorted(result_df.collect()) == expected


def test_threshold_is_inclusive_and_grouping_is_transitive(table):
    docs = [
        (4, make_numbered_words(0, 16)),
        (3, make_numbered_words(0, 20).upper()),
        (5, make_numbered_words(0, 25).replace(" ", "\n ")),
        (1, make_numbered_words(0, 12)),
        (6, "too few"),
        (7, " Too\tfew "),
        (8, "too few words"),
    ]
    rows = index_by_key(find_near_duplicate_groups(table(docs)), "doc_id")
    assert {
        key: (row["n_shingles"], row["component_id"]) for key, row in rows.items()
    } == {
        4: (12, 3),
        3: (16, 3),
        5: (21, 3),
        1: (8, 1),
        6: (1, 6),
        7: (1, 6),
        8: (1, 8),
    }


def test_mutated_copies_and_partially_overlapping_texts_match_reference(table):
    rng, texts = random.Random(7), []
    for length in (6, 12, 30, 70, 140):
        variants = [rng.choices(range(12), k=length)]
        for _ in range(60):
            variant = list(rng.choice(variants))
            for _ in range(1 + length // 40):
                i = rng.randrange(len(variant) + 1)
                variant[i : i + rng.randrange(2)] = rng.choices(
                    range(12), k=rng.randrange(3)
                )
            variants.append(variant)
        texts += [" ".join(map(str, words)) for words in variants]
    lines = [make_numbered_words(20 * n, 20 * n + 20) for n in range(8)]
    texts += [" ".join(rng.sample(lines, 4)) for _ in range(900)]
    docs = list(enumerate(rng.sample(texts, len(texts))))
    result_df = find_near_duplicate_groups(
        table(docs), class_limits=(4, 40), shard_bytes=20_000
    )
    assert_same_rows(result_df, plain.near_duplicate_groups(docs))


def test_edge_case_rows(table, odd_docs):
    docs = [*odd_docs, (1, odd_docs[4][1] + " and more"), (2, "one id with"), (3, None)]
    docs += [(4, "two different texts"), (5, "a row without an id")]
    assert_same_rows(
        find_near_duplicate_groups(table(docs)), plain.near_duplicate_groups(docs)
    )


def test_finds_all_similar_pairs_of_distinct_texts(table, odd_docs):
    docs = [(n, make_numbered_words(n // 30, 40 + n % 30)) for n in range(600)]
    docs += [(1000 + n, f"{make_numbered_words(100, 116)} own{n}") for n in range(300)]
    docs += [
        *odd_docs,
        (700, docs[7][1].upper()),
        (701, "One id  with"),
        (None, docs[0][1]),
    ]
    docs.append((702, odd_docs[4][1] + " and more"))
    texts = {(key, tuple(plain.words(text))) for key, text in docs if key is not None}
    min_id_by_text = {words: key for key, words in sorted(texts, reverse=True) if words}
    sets = sorted(
        (key, plain.shingles(" ".join(words))) for words, key in min_id_by_text.items()
    )
    all_pairs = (
        (a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(sets, 2)
    )

    edges, members = find_similar_pairs(table(docs), class_limits=(4, 400))
    assert sorted(edges.collect()) == sorted(
        pair for pair in all_pairs if pair[2] >= 0.75
    )
    assert sorted(members.collect()) == [(700, 7), (907, 701)]


def test_empty_table_has_no_similar_pairs(table):
    assert [df.count() for df in find_similar_pairs(table([]))] == [0, 0]


def test_corpus_matches_reference(spark, corpus):
    assert_same_rows(
        near_duplicates(spark, corpus.path), plain.near_duplicate_groups(corpus.docs)
    )
