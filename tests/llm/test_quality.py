import random

import pytest

from claimhouse.llm import queries
from claimhouse.llm.corpus import read_table
from claimhouse.llm.quality import Threshold, assess_quality, drop_low_quality
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_documents, generate_prose
from tests.support import assert_same_rows

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def get_quality_counts(documents_df):
    return assess_quality(documents_df).select(
        "doc_id", *(f"quality.counts.{name}" for name in COUNT_FIELDS)
    )


def test_counts_match_brute_force_on_sample_table(spark, small_dir, sample):
    expected = []
    for doc_id, text in zip(sample["doc_id"], sample["text"]):
        n_words, *_, n_repeat_words = counts = brute_force.quality_counts(text)
        expected.append((doc_id, *counts, n_words < 50 or 2 * n_repeat_words > n_words))
    result_df = queries.quality_verdicts(spark, small_dir)
    assert_same_rows(result_df.select("doc_id", *COUNT_FIELDS, "base_failed"), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_quality_verdicts_match_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    labeled_rows = verdicts_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert {(row.quality, row.kept) for row in labeled_rows if not row.base_failed} == {
        (0, False),
        (1, True),
    }


def test_counts_match_brute_force_on_random_short_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "é", "#", "\n", "\r\n", "\x0b", " ", "\U0001f600"]
    texts = [
        "".join(rng.choices(fragments, [9, 9] + [1] * 8, k=n % 30)) for n in range(300)
    ]
    expected = [(n, *brute_force.quality_counts(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        get_quality_counts(make_numbered_documents(spark, texts)), expected
    )


def test_reports_names_of_failed_rules(spark):
    words = generate_prose(0).split()
    lines = [" ".join(words[i : i + 8]) for i in range(0, len(words), 8)]
    cases = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["words"],
        " ".join(word * 3 if len(word) > 3 else word for word in words): [
            "mean_word_length"
        ],
        " ".join(words) + " #########": ["symbols_per_word"],
        " ".join(word for word in words if len(word) > 3): ["stop_word_share"],
        " ".join(words * 2): ["repeated_word_share"],
        "\n".join(words): ["words_per_line"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
    }
    assessed_rows = assess_quality(make_numbered_documents(spark, cases)).collect()
    assert {row.text: row.quality.failed for row in assessed_rows} == cases


def test_supports_custom_thresholds(spark):
    documents_df = make_numbered_documents(
        spark, ["och så", "one\none\none\ntwo", None]
    )
    swedish_df = drop_low_quality(
        documents_df, [Threshold("stop_word_share", least=0.5)], ["och"]
    )
    low_repetition_df = drop_low_quality(
        documents_df, [Threshold("duplicate_line_share", most=0.4)]
    )
    assert_same_rows(swedish_df.select("doc_id"), [(0,)])
    assert_same_rows(low_repetition_df.select("doc_id"), [(0,), (2,)])
    assert drop_low_quality(documents_df, []).count() == 3
    with pytest.raises(ValueError, match="none of the measures"):
        Threshold("beauty")


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(get_quality_counts(odd_documents), expected)
    filtered_df = drop_low_quality(odd_documents)
    assert filtered_df.columns == odd_documents.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(1,), (1,), (1,), (2,), (None,), (-(2**62),)]
    )
    assert assess_quality(no_documents).collect() == []


def test_plan_splits_text_once_without_shuffle_or_python_udf(spark, small_dir, capsys):
    queries.quality_verdicts(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert plan.count("split(") == 1
