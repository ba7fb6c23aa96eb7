import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from claimhouse.llm.queries import PACKING_TOKENIZER
from claimhouse.runtime.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, documents, generate_prose
from tests.support import assert_same_rows


def write_benchmark(spark, data_dir, items):
    documents(spark, items).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = generate_prose(9, words=12)
    long_text = generate_prose(1, words=3000)
    rows = [
        *[(0, generate_prose(0))] * 2,
        (1, long_text),
        (2, long_text + " again"),
        (3, f"{generate_prose(3)} {question}"),
        # The email address is synthetic.
        (4, f"{generate_prose(4)} someone@example.org"),
        (None, generate_prose(5)),
        (6, "too short"),
        (7, None),
    ]
    write_benchmark(spark, tmp_path, [(1, question)])
    documents_df = documents(spark, rows).withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS}
    )
    expected_ids_by_stage = [
        [0, 0, 1, 2, 3, 4, None],
        [0, 1, 3, 4, None],
        [0, 1, 4, None],
        [0, 1, 4, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_dtypes = documents_df.dtypes
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)))
        assert documents_df.dtypes == input_dtypes
        assert_same_rows(
            documents_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )

    packed_rows = corpus_pipeline.STAGES[-1][1](
        spark, documents_df, str(tmp_path)
    ).collect()
    redacted_token_ids = np.array(
        brute_force.token_ids(PACKING_TOKENIZER, f"{generate_prose(4)} [EMAIL]"), "<u4"
    )
    assert {row.doc_id for row in packed_rows} == {0, 1, 4, None}
    assert [row.ids_crc32 for row in packed_rows if row.doc_id == 4] == [
        zlib.crc32(redacted_token_ids)
    ]


def test_empty_corpus_produces_no_chunks(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
