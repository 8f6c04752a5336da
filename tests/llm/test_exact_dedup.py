import random

import duckdb

from areal.llm.__main__ import main
from areal.llm.exact_dedup import find_duplicate_groups
from areal.statements import build_statement
from tests.llm import plain
from tests.support.compare import assert_same_rows, index_by_key


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(table):
    docs = [
        (5, "ab c"),
        (3, "a bc"),
        (1, "abc"),
        (2, "ABC"),
        (4, "a bc"),
        (None, "abc "),
    ]
    rows = index_by_key(find_duplicate_groups(table(docs)), "doc_id")
    assert {key: (row["keep_id"], row["group_size"]) for key, row in rows.items()} == {
        5: (3, 4),
        3: (3, 4),
        1: (3, 4),
        None: (3, 4),
        2: (2, 1),
        4: (4, 1),
    }


def test_distinguishes_texts_with_shared_blocks(table):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "ba", "é", " "], k=rng.randrange(9)))
        for _ in range(600)
    ]
    docs = list(enumerate(texts + ["ab" * count for count in range(10)]))
    assert_same_rows(
        find_duplicate_groups(table(docs), block_bytes=2), plain.duplicate_groups(docs)
    )


def test_edge_case_rows(table, odd_docs):
    docs = [*odd_docs, (1, "x" * 19_999 + "y"), (2, "x " * 20_000), (2, "x " * 20_000)]
    assert_same_rows(find_duplicate_groups(table(docs)), plain.duplicate_groups(docs))
    assert find_duplicate_groups(table([])).count() == 0


def test_cli_output_on_corpus_matches_reference(spark, corpus, tmp_path):
    main(["exact_duplicates", corpus.path, "--output", f"{tmp_path}/groups"])
    groups = spark.read.parquet(f"{tmp_path}/groups")
    assert_same_rows(groups, plain.duplicate_groups(corpus.docs))

    documents = duckdb.read_parquet(f"{corpus.path}/documents.parquet")
    sql_result = documents.query("documents", build_statement("exact_duplicates"))
    assert_same_rows(groups, sql_result.to_arrow_table().to_pylist())
