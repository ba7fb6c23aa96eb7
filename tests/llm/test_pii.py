"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from claimhouse.llm import pii, queries
from claimhouse.llm.pii import (
    LEARNED_KIND,
    BootstrapConfig,
    detect_pii,
    learn_patterns,
    redact,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_numbered_documents
from tests.support import assert_same_rows, make_df, rows_of

CARD_NUMBER = "4111 1111 1111 1111"

# Numbers with a country code seed the "call me" pattern, which matches the local numbers.
# Those then seed "night line", the only pattern that matches 555-0999.
LOCAL_PHONE_NUMBERS = [f"555-01{n:02d}" for n in range(14)]
TRAINING_TEXTS = [
    *(f"Call me: +1 202 555 0{n:03d}." for n in range(90)),
    *(f"Please call me {number}" for number in LOCAL_PHONE_NUMBERS),
    *(f"Night line {number}" for number in [*LOCAL_PHONE_NUMBERS, "555-0999"]),
    *(f"Order number 7000{n}" for n in range(20)),
    *["Order number +1 202 555 0000"] * 200,
]


def detect_learned_pii_values(spark, texts, **options):
    detections = detect_pii(make_numbered_documents(spark, texts), **options).collect()
    spans = [(texts[row.doc_id], span) for row in detections for span in row.spans]
    return {
        text[span.start : span.end] for text, span in spans if span.kind == LEARNED_KIND
    }


def test_validated_spans_match_brute_force_on_sample_table(spark, small_dir, sample):
    expected = []
    for doc_id, spans in zip(
        sample["doc_id"], map(brute_force.personal_spans, sample["text"])
    ):
        counts = [sum(span[0] == kind for span in spans) for kind in pii.PII_FORMATS]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data(spark, small_dir), expected)


def test_validated_spans_match_brute_force_on_random_near_misses(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-_+( a0\n\U0001f600",
        "x@y.z",
        "255.",
        "256.",
        "007",
        "1.2.3.4",
        "+49 30 ",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(600)] + [
        "a@b.c_d@e.f"
    ]
    detections = detect_pii(
        make_numbered_documents(spark, texts), settings=BootstrapConfig(iterations=0)
    ).collect()
    assert len(detections) == len(texts)
    for row in detections:
        assert list(map(tuple, row.spans)) == brute_force.personal_spans(
            texts[row.doc_id]
        )


def test_redacts_long_runs_and_many_matches_without_overflow_or_hang(spark):
    texts = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "a@" + "b." * 100_000]
    texts.append("é x@y.z " * 10_000)
    redacted = dict(redact(make_numbered_documents(spark, texts)).collect())
    assert redacted == dict(enumerate([*texts[:3], "[EMAIL].", "é [EMAIL] " * 10_000]))


@pytest.mark.parametrize(("iterations", "last"), [(1, []), (3, ["555-0999"])])
def test_bootstrapping_uses_patterns_from_previous_iteration(spark, iterations, last):
    detected_values = detect_learned_pii_values(
        spark, TRAINING_TEXTS, settings=BootstrapConfig(iterations=iterations)
    )
    assert detected_values == {*LOCAL_PHONE_NUMBERS, *last}


def test_does_not_learn_pattern_from_duplicates_of_one_seed(spark):
    patterns = {
        row.pattern
        for row in learn_patterns(
            make_numbered_documents(spark, TRAINING_TEXTS)
        ).collect()
    }
    assert {"call me _", "night line _"} <= patterns
    assert not any("number" in pattern for pattern in patterns)


def test_uses_known_identifiers_as_seeds(spark):
    record_ids = [f"MRN-4400{n:02d}" for n in range(12)]
    texts = [f"Patient record {record_id} was updated" for record_id in record_ids] + [
        "Part AB-123456 was shipped"
    ]
    assert detect_learned_pii_values(
        spark, texts, known=make_df(spark, value=record_ids[:10])
    ) == set(record_ids)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        (1, "\U0001f600 a@b.org or 10.0.0.1.", "\U0001f600 [EMAIL] or [IP]."),
        (1, f"{CARD_NUMBER} twice", "[CARD] twice"),
        (1, f"{CARD_NUMBER} twice", "[CARD] twice"),
        (None, "me@10.0.0.1 +1 202 555 0100", "[EMAIL] [PHONE]"),
        (
            2,
            "Version 2.0 of 1999 cost 300.400.500.600",
            "Version 2.0 of 1999 cost 300.400.500.600",
        ),
    ]
    documents_df = documents(spark, [case[:2] for case in cases]).withColumn(
        "n_chars", F.length("text")
    )
    assert_same_rows(
        redact(documents_df), [(doc_id, text, len(text)) for doc_id, _, text in cases]
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    span_counts_df = detect_pii(odd_documents).select("doc_id", F.size("spans"))
    assert_same_rows(span_counts_df, [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS])
    assert_same_rows(redact(odd_documents), rows_of(odd_documents))
    assert redact(no_documents).collect() == []
