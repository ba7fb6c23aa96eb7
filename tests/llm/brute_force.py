"""Naive single-machine reference implementations that compute the operators' expected results."""

import os
import re
import string
from collections import Counter
from functools import cache
from pathlib import Path

import xxhash
from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def consecutive_runs(positions):
    """Return the maximal runs of consecutive integers in a set as (start, exclusive end) pairs."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


@cache
def tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids + [2]


def quality_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(doc_words, 3))
    repeat_starts = [
        pos
        for pos, trigram in enumerate(sliding_windows(doc_words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({pos + offset for pos in repeat_starts for offset in range(3)}),
    )


def simhash(text, width=3):
    doc_words = words((text or "").translate(_ASCII_LOWER))
    shingles = Counter(
        sliding_windows(doc_words, min(width, len(doc_words))) if doc_words else []
    )
    hashes = {
        xxhash.xxh64_intdigest(" ".join(s).encode(), 42): n for s, n in shingles.items()
    }
    votes = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > shingles.total())


def connected_components(documents, radius):
    """Given (ID, fingerprint) pairs, map each fingerprint to the minimum ID in its component."""
    min_ids, unvisited = {}, {fingerprint for _, fingerprint in documents}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            component += neighbors
            unvisited -= neighbors
        ids = [
            doc_id
            for doc_id, fingerprint in documents
            if doc_id is not None and fingerprint in set(component)
        ]
        min_ids |= dict.fromkeys(component, min(ids, default=None))
    return min_ids


def remove_duplicate_spans(texts, width):
    """Return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[pos : pos + width]
        for text in encoded
        for pos in range(len(text) - width + 1)
    )
    results = []
    for text in encoded:
        removed, span_end = set(), 0
        for pos in range(len(text)):
            if window_counts[text[pos : pos + width]] > 1:
                span_end = pos + width
            if pos < span_end:
                removed.add(pos)
        results.append(
            (
                consecutive_runs(removed),
                bytes(b for pos, b in enumerate(text) if pos not in removed),
            )
        )
    return results


def overlaps(texts, items, width=10):
    """Return each text's word count, overlapping spans and sorted IDs of matching benchmark items."""

    def split_words(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )

    ngram_index = {}
    for item_id, text in items:
        for ngram in sliding_windows(
            split_words(text), min(width, len(split_words(text))) or 1
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_words in map(split_words, texts):
        matched_positions, ids = set(), set()
        for length in set(map(len, ngram_index)):
            for pos, ngram in enumerate(sliding_windows(doc_words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(pos, pos + length))
                    ids |= ngram_index[ngram]
        results.append(
            (
                len(doc_words),
                consecutive_runs(matched_positions),
                sorted(map(str, ids - {None})),
            )
        )
    return results


def _passes_luhn(digits):
    doubled = (int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


def personal_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and _passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
