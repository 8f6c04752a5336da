"""All credentials in this file are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from areal.llm import automaton
from areal.llm.queries import secret_report
from areal.llm.secret_scan import BASE_RULES, RULES, compile_rules, find_secrets
from tests.llm import plain
from tests.support.compare import index_by_key, collect_rows


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    simple_dfa = automaton.compile_search_automaton(["ab+"])
    redundant_dfa = automaton.compile_search_automaton(["(ab|abb)(b|bb)*"])
    assert len(simple_dfa.moves) == len(redundant_dfa.moves) == 3


@pytest.mark.parametrize("pattern", ["a*", "^a", r"(a)\1", "a(?=b)", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        automaton.compile_search_automaton([pattern])


def test_combined_automaton_accepts_at_match_end_offsets():
    patterns = ["a(b|cd)*d", "(?i:A)[^a]{2,3}", "(a*b)?c.", "d[abc]+d"]
    text = "".join(random.Random(2).choices("abcd", weights=[9, 9, 9, 1], k=700))
    dfa = automaton.compile_search_automaton(patterns)
    accepted = dfa.accepts[dfa.run(np.frombuffer(text.encode(), np.uint8))]
    for pattern_index, pattern in enumerate(patterns):
        is_match_end = [
            bool(re.search(f"(?:{pattern})$", text[: end + 1]))
            for end in range(len(text))
        ]
        assert accepted[:, pattern_index].tolist() == is_match_end


def test_base_rules_match_regex_reference():
    rng = random.Random(3)
    fragments = [
        "Token",
        "passwd",
        "API_key",
        "apikey",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABC123",
        "é😀",
    ]
    fragments += [
        "0123456789abcdef",
        "x",
        "\n",
        "secret=",
        " " * 300,
        "ſecret",
        "toKen",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    actual = compile_rules(BASE_RULES).scan(pa.array(texts)).to_pylist()
    assert actual == [plain.base_secrets(text) for text in texts]
    assert {secret["kind"] for secrets in actual for secret in secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_match_below_min_length_still_consumes_input():
    assert compile_rules(BASE_RULES).scan(
        pa.array(["token=token: 123456789"])
    ).to_pylist() == [[]]


def test_detects_known_credential_formats():
    samples = {
        "-----BEGIN EC PRIVATE KEY-----": "private_key",
        "ghp_" + "X" * 36: "api_token",
        "xoxb-" + "0" * 20: "api_token",
        f"eyJhbGci{'x' * 15}.{'y' * 15}.zzzz": "api_token",
        "://nobody:nothing@": "url_password",
    }
    actual = (
        compile_rules(RULES)
        .scan(pa.array([f"é {text}." for text in samples]))
        .to_pylist()
    )
    assert actual == [
        [{"kind": kind, "start": 2, "end": 2 + len(text)}]
        for text, kind in samples.items()
    ]


def test_handles_edge_case_rows(table, odd_docs):
    docs = [
        *odd_docs,
        (1, "0" * 50_000),
        (2, "é" * 600_000 + "secret" + " " * 5000 + "=12345678"),
    ]
    actual = [
        (row["doc_id"], row["secrets"])
        for row in collect_rows(find_secrets(table(docs)))
    ]
    expected = [(doc_id, plain.base_secrets(text)) for doc_id, text in docs]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert find_secrets(table([])).count() == 0


def test_secret_report_matches_reference_on_corpus(spark, large_corpus):
    report = index_by_key(secret_report(spark, large_corpus.path), "doc_id")
    for doc_id, text in large_corpus.docs:
        row, secrets = report.pop(doc_id), plain.base_secrets(text)
        spans = ["{kind}:{start}:{end}".format(**secret) for secret in secrets]
        assert row["base_sha256"] == plain.sha256(",".join(spans))
        assert set(spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(secret["kind"] == kind for secret in secrets)
    assert not report
