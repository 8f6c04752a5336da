"""Naive Python reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text, word_pattern=f"[^{WHITESPACE_CHARS}]+"):
    return re.findall(word_pattern, (text or "").encode().lower().decode())


def duplicate_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(f"[{WHITESPACE_CHARS}]", "", text or "")].append(
            (doc_id, text or "")
        )
    for normalized_text, rows in groups.items():
        keep_id = min(rows, key=lambda row: (-len(row[1]), row[0] is None, row[0]))[0]
        for doc_id, _ in rows:
            yield {
                "doc_id": doc_id,
                "keep_id": keep_id,
                "group_size": len(rows),
                "kept": doc_id == keep_id,
                "text_sha256": sha256(normalized_text),
            }


def base_secrets(text):
    assign_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [("assign", assign_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    rules.append(("hex", "[0-9a-f]+", 0, 32))
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


def contamination(docs, items, ngram_size=13):
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text, word_pattern)
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index[tuple(item_words[start : start + ngram_size])].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        doc_words = words(text, word_pattern)
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(doc_words) - size + 1):
                if matched_ids := ngram_index.get(
                    tuple(doc_words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        yield {
            "doc_id": doc_id,
            "n_words": len(doc_words),
            "n_hit": len(hit_positions),
            "item_ids": sorted(item_ids),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(doc_words),
        }


def token_index(docs, tokenizer_file, eos_id=1):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    for doc_id, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum,
        }
        start += len(ids)


def shingles(text, size=5):
    tokens = words(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def near_duplicate_groups(docs, threshold_pct=75, shingle_size=5):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in docs]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        is_similar = overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )
        if is_similar and None not in (a, b) and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    for doc_id, shingle_set in shingle_sets:
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": min(groups[doc_id]),
        }


def unigram_scores(docs, train_docs):
    counts = Counter(token for _, text in train_docs for token in [*words(text), None])
    total = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*words(text), None]]
        probs = (
            (count + 0.1) / (total + 0.1 * (len(counts) + 1)) for count in token_counts
        )
        yield {
            "doc_id": doc_id,
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "train_tokens": total,
            "base_score": math.fsum(map(math.log10, probs)),
        }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds
