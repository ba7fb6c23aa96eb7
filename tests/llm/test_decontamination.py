import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from claimhouse.llm import queries
from claimhouse.llm.corpus import read_table
from claimhouse.llm.decontamination import drop_contaminated, find_overlaps
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, rows_of


def make_benchmark(spark, items):
    return (
        documents(spark, items)
        .toDF("item_id", "text")
        .withColumn("key", F.lit("clash"))
    )


def assert_matches_brute_force(df, rows, items, window=10):
    ids, texts = zip(*rows)
    expected = zip(ids, brute_force.overlaps(texts, items, window))
    actual = find_overlaps(df, make_benchmark(df.sparkSession, items), window).collect()
    assert Counter(
        (*r[:2], tuple(map(tuple, r.spans)), *r.item_ids) for r in actual
    ) == Counter(
        (doc_id, word_count, tuple(spans), *item_ids)
        for doc_id, (word_count, spans, item_ids) in expected
    )


def test_sample_overlaps_match_brute_force(spark, small_dir, sample):
    overlaps = brute_force.overlaps(
        sample["text"], rows_of(read_table(spark, small_dir, "benchmark"))
    )
    expected = []
    for doc_id, (word_count, spans, ids) in zip(sample["doc_id"], overlaps):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        matched_word_count = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                word_count,
                matched_word_count,
                len(ids),
                digest,
                matched_word_count > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlaps(spark, small_dir), expected)


def test_finds_shared_ngrams_at_any_offset_and_ignores_shorter_matches(spark):
    item_words = generate_prose(0, words=40).split()
    spans = [
        item_words[start : start + length] for start in range(30) for length in (9, 10)
    ]
    rows = [
        (n, "ZZ " * (n % 7) + ", ".join(span).title() + "!")
        for n, span in enumerate(spans)
    ]
    # Force a hash collision: these two words differ only in the middle, which the hash ignores.
    rows.append((99, "aaaaaaaa1aaaaaaaa"))
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (8, "aaaaaaaa2aaaaaaaa"),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, items)
    clean_df = drop_contaminated(documents(spark, rows), make_benchmark(spark, items))
    assert_same_rows(clean_df, rows[::2])


def test_handles_short_items_and_repetitive_texts(spark):
    rng = random.Random(1)

    def generate_text(word_count):
        return "".join(
            rng.choices(["a ", "B_", "é\n", "É.. "], [9, 9, 1, 1], k=word_count)
        )

    rows = [(n, generate_text(n % 40)) for n in range(200)]
    items = [(n, generate_text(3 + n % 12)) for n in range(24)] + [
        (100, "é"),
        (101, "a " * 30),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, items, window=6)


def test_handles_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    items = [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (None, "word"),
        (2, None),
        (3, " ?! "),
        (4, "la la"),
    ]
    assert_matches_brute_force(odd_documents, EDGE_CASE_ROWS, items)
    clean_df = drop_contaminated(odd_documents, make_benchmark(spark, []))
    assert_same_rows(clean_df, rows_of(odd_documents))
    assert find_overlaps(no_documents, make_benchmark(spark, items)).collect() == []
