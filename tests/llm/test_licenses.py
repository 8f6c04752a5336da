import random
import re
import textwrap
from itertools import pairwise

import pyarrow as pa
import pytest

from areal.llm.license_templates import TEMPLATES
from areal.llm.licenses import LicenseMatcher, align, find_licenses
from areal.llm.queries import license_report
from tests.support.compare import index_by_key, collect_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scan():
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    return lambda text: matcher.scan(pa.array([text]))[0]


def test_align_anchors_on_unique_words_then_aligns_gaps():
    text = "moved the cat x the dog".split()
    template = "the cat the dog moved".split()
    assert align(text, template) == [(1, 0), (2, 1), (4, 2), (5, 3)]


def test_align_pairs_equal_words_in_order():
    rng = random.Random(10)
    for _ in range(300):
        text, template = (rng.choices(range(8), k=rng.randrange(25)) for _ in "ab")
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
        assert align(text, text) == [(i, i) for i in range(len(text))]


def test_distinguishes_each_template_from_similar_licenses(scan):
    for template in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 30), " * ")
        matches = scan(f"/* the é\n{comment}\n */ of the")
        assert [(m["license"], m["coverage"]) for m in matches] == [
            (template.license, 1)
        ]


def test_edited_license_has_lower_coverage_and_correct_span(scan):
    edited = (
        TEMPLATES[0].text.replace("any person", "whoever is").replace("merge, ", "")
    )
    (match,) = scan(f"Ünïcödé 😀 {edited} More text.")
    assert (match["license"], match["start"], match["end"]) == (
        "MIT",
        10,
        9 + len(edited),
    )
    assert 0.95 < match["coverage"] < 1


@pytest.mark.parametrize("spelling", ["sub license", "sub-license", "sublicence"])
def test_spelling_variant_reduces_coverage_by_one_word(scan, spelling):
    matches = scan(TEMPLATES[0].text.replace("sublicense", spelling))
    assert [(match["license"], match["coverage"]) for match in matches] == [
        ("MIT", 86 / 87)
    ]


@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"])
def test_detects_long_license_regardless_of_edit_positions(scan, name):
    # The corrupted license texts are synthetic test data.
    template = next(template for template in TEMPLATES if template.license == name)
    words = re.findall(r"\w+", template.text)
    matcher = LicenseMatcher([template], 0.8)
    positions = range(len(words))
    max_edits = len(words) // 5
    rng = random.Random(12)
    rarest_first = sorted(
        positions, key=lambda i: (words.count(words[i]), -len(words[i]))
    )

    def corrupt_words(indices):
        return " ".join("zzz" if i in indices else word for i, word in enumerate(words))

    assert all(
        [match["license"] for match in scan(corrupt_words([i]))] == [name]
        for i in positions
    )
    # With this many edits a similar license can score higher, so match only this template.
    edit_sets = [
        rarest_first[:max_edits],
        *(rng.sample(positions, max_edits) for _ in range(20)),
    ]
    assert all(
        matcher.scan(pa.array([corrupt_words(indices) for indices in edit_sets]))
    )
    assert matcher.scan(pa.array([corrupt_words(rarest_first[: max_edits + 1])])) == [
        []
    ]


@pytest.mark.parametrize(("notice", "name"), NOTICES.items())
def test_detects_repeated_notice_without_unique_words(scan, notice, name):
    for repeats in (2, 3, 50):
        assert {match["license"] for match in scan(f"{notice} " * repeats)} == {name}


def test_mentions_and_shuffled_words_do_not_match(scan):
    words = TEMPLATES[0].text.split()
    assert not scan(" ".join(random.Random(11).sample(words, len(words))))
    assert not scan(
        "Er kam mit the license. Licensed under the Other License, Version 2.0."
    )


def test_edge_case_rows(table, odd_docs):
    docs = [*odd_docs, (1, odd_docs[4][1] + " All rights reserved")]
    docs += [(2, "All rights"), (3, "reserved")]
    rows = collect_rows(find_licenses(table(docs).coalesce(1)))
    assert len(rows) == len(docs) and [
        row["doc_id"] for row in rows if row["matches"]
    ] == [1]
    assert find_licenses(table([])).count() == 0


def test_detects_verbatim_notices_in_corpus(spark, large_corpus):
    report = index_by_key(license_report(spark, large_corpus.path), "doc_id")
    unexpected_count = 0
    for doc_id, text in large_corpus.docs:
        row = report.pop(doc_id)
        verbatim = {
            name for notice, name in NOTICES.items() if notice in " ".join(text.split())
        }
        detected = {match["license"] for match in row["matches"]}
        assert verbatim <= detected and row["license"] in (detected or {None})
        unexpected_count += len(detected - verbatim)
    assert not report and unexpected_count < 10
