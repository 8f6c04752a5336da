import math

import numpy as np
import pytest
from tokenizers import Tokenizer

from areal.llm import elias_fano
from areal.llm.queries import WORD_TOKENIZER, token_file_index, tokenizer_path
from areal.llm.token_files import Encoder, read_token_files, write_token_files
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 5000])
@pytest.mark.parametrize("largest_gap", [1, 3, 2000, 2**40])
def test_elias_fano_supports_random_access_at_near_optimal_size(count, largest_gap):
    rng = np.random.default_rng(5)
    values = np.cumsum(rng.integers(0, largest_gap, count))
    encoded = elias_fano.encode(values)
    for indices in (np.arange(count), rng.integers(0, count, 7), np.array([count - 1])):
        assert (
            elias_fano.EliasFano(encoded)[indices].tolist() == values[indices].tolist()
        )
    assert (
        8 * len(encoded) <= count * (2.2 + math.log2(max(values[-1] / count, 1))) + 128
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, table, odd_docs, tmp_path, settings, name, by_word
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [
        *odd_docs,
        *((n, f"Text number {n}, it's DONE.\x85Next") for n in range(60, 0, -1)),
    ]
    docs.append((70, "a delete sign \x7f between and\x7f in words"))
    write_token_files(table(docs), str(tmp_path), tokenizer_path(name), 1, by_word, 200)
    rows = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in docs
    ]
    assert sorted(((r["doc_id"], r["ids"]) for r in rows), key=str) == sorted(
        expected, key=str
    )
    assert [row["doc_id"] for row in rows[2:]] == sorted(
        n for n, _ in docs if n is not None
    )
    end_offsets = np.cumsum([len(row["ids"]) for row in rows]).tolist()
    assert [row["start"] + row["n_tokens"] for row in rows] == end_offsets

    rows_in_range = [row for row in rows if row["doc_id"] in range(20, 31)]
    assert_same_rows(
        read_token_files(spark, str(tmp_path), between=(20, 30)), rows_in_range
    )


def test_empty_table(spark, table, tmp_path):
    write_token_files(table([]), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        Encoder(tokenizer_path(BYTE_TOKENIZER), 1, by_word=True)


def test_token_file_index_matches_reference_on_corpus(spark, corpus):
    expected = plain.token_index(corpus.docs, tokenizer_path(WORD_TOKENIZER))
    assert_same_rows(token_file_index(spark, corpus.path), expected)
