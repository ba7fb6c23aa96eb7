import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimhouse.llm import queries
from claimhouse.llm.corpus import read_table
from claimhouse.llm.language import (
    UNDETERMINED,
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_same_rows, make_df

CYRILLIC = str.maketrans("abcdefghijklmnoprstuvé", "абцдефгхийклмнопрстувё")


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.predicted_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 < row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    corrupted_label = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    documents_df = read_table(spark, small_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    documents_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        tuple(row) for row in queries.predicted_languages(spark, small_dir).collect()
    ]
    assert_same_rows(queries.predicted_languages(spark, str(tmp_path)), expected)


def test_fits_one_centroid_per_script_and_rejects_unseen_script(spark):
    texts = [generate_prose(n).translate(CYRILLIC if n % 2 else {}) for n in range(40)]
    model = fit_language_model(
        make_df(spark, text=texts, lang=["sr"] * 40), TrainingConfig(30, 2)
    )
    assert model.languages == ("sr", "sr")
    assert model.centroids[:, 0] @ model.centroids[:, 1] < 0.2
    for unseen_text in (
        generate_prose(99),
        generate_prose(99).translate(CYRILLIC).upper(),
    ):
        assert model.classify(unseen_text)[::2] == ("sr", False)
    assert model.classify("これは学習していない言語の文です")[::2] == ("sr", True)


def test_classify_uses_full_text_and_breaks_ties_alphabetically(spark):
    latin = generate_prose(0)
    cyrillic = generate_prose(0).translate(CYRILLIC)
    model = fit_language_model(
        make_df(spark, text=[latin, latin, cyrillic], lang=["b", "a", "c"])
    )
    assert model.classify(latin) == ("a", pytest.approx(1.0), False)
    assert (
        model.classify(latin[:30] + generate_prose(1, 5000).translate(CYRILLIC))[0]
        == "c"
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    model = fit_language_model(
        odd_documents.withColumn("lang", F.when(F.col("doc_id") < 7, "en"))
    )
    result_df = identify_languages(odd_documents, model)
    expected = [
        (i, "en" if (text or "").strip() else UNDETERMINED)
        for i, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.select("doc_id", "language"), expected)
    assert model.classify("12 + 3 = ́!") == (UNDETERMINED, 0, True)
    assert identify_languages(no_documents, model).collect() == []
    empty_model = fit_language_model(no_documents.withColumn("lang", F.lit("en")))
    assert empty_model.classify("some words") == (UNDETERMINED, 0, True)
