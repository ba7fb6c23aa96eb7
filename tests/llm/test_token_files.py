import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from claimhouse.llm import queries
from claimhouse.llm.dac import CodeReader, write_codes
from claimhouse.llm.queries import STORAGE_TOKENIZER
from claimhouse.llm.tasks import BATCH_BYTES_CONFIG_KEY
from claimhouse.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_documents, generate_prose
from tests.support import assert_same_rows, session_settings


def id_bytes(text):
    return np.array(brute_force.token_ids(STORAGE_TOKENIZER, text), "<u4").tobytes()


def make_encoded_reader(token_ids):
    stream = pa.BufferOutputStream()
    write_codes(
        stream, token_ids, pa.array([7], pa.int64()), np.array([0, len(token_ids)])
    )
    return pa.BufferReader(stream.getvalue())


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_point_and_range_reads_round_trip_at_every_code_depth(distinct):
    rng = np.random.default_rng(distinct)
    token_ids = rng.permutation(
        np.append(np.arange(distinct), rng.zipf(1.3, 3000) % distinct)
    )
    reader = CodeReader(make_encoded_reader(token_ids))
    assert np.array_equal(reader.ids(0, len(reader)), token_ids)
    for start, stop in [
        (0, 0),
        (511, 513),
        *np.sort(rng.integers(len(token_ids), size=(100, 2))),
    ]:
        assert reader[start] == token_ids[start]
        assert np.array_equal(reader.ids(start, stop), token_ids[start:stop])
    with pytest.raises(IndexError):
        reader.ids(0, len(token_ids) + 1)


def test_point_lookup_reads_few_bytes_and_file_is_smaller_than_uint16_encoding():
    token_ids = np.random.default_rng(0).zipf(1.2, 500_000) % 5000
    file_spy = Mock(wraps=make_encoded_reader(token_ids))
    reader = CodeReader(file_spy)
    rare_token_index = int(np.flatnonzero(token_ids > 4000)[-1])
    file_spy.read_at.reset_mock()
    assert reader[rare_token_index] == token_ids[rare_token_index]
    assert sum(call.args[0] for call in file_spy.read_at.call_args_list) <= 70
    assert file_spy.size() < 1.6 * len(token_ids)


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a file of"):
        CodeReader(pa.BufferReader(b"PAR1 and so on"))


def test_sample_table_round_trips_in_order(spark, small_dir, sample):
    encoded_texts = [id_bytes(text) for text in sample["text"]]
    lengths = [len(token_bytes) // 4 for token_bytes in encoded_texts]
    offsets = accumulate(lengths, initial=0)
    expected = list(
        zip(sample["doc_id"], offsets, lengths, map(zlib.crc32, encoded_texts))
    )
    assert_same_rows(queries.stored_tokens(spark, small_dir), expected)


def test_manifest_locates_tokens_and_excludes_orphan_files(spark, tmp_path):
    texts = [generate_prose(n) for n in range(60)]
    output_dir = tmp_path / "token files"
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: "1000"}):
        manifest_df = write_token_files(
            make_numbered_documents(spark, texts),
            str(output_dir),
            STORAGE_TOKENIZER,
            2,
            500,
        )
    (output_dir / "tokens-00000000-000000-lost.dac").write_bytes(
        b"DAC1 cut short by a lost executor"
    )
    all_token_ids = np.frombuffer(b"".join(map(id_bytes, texts)), "<u4")
    assert manifest_df.count() > 8
    for entry in manifest_df.collect():
        with open_token_file((output_dir / entry.file).as_uri()) as reader:
            assert reader[17] == all_token_ids[entry.start + 17]
    assert read_token_files(spark, str(output_dir)).count() == len(texts)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_numbered_documents(spark, texts), str(output_dir), STORAGE_TOKENIZER, 2
        )


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, tmp_path
):
    write_token_files(odd_documents, str(tmp_path / "odd"), STORAGE_TOKENIZER, 2)
    stored_df = read_token_files(spark, str(tmp_path / "odd"))
    assert_same_rows(
        stored_df.select("doc_id", "ids"),
        [(i, id_bytes(text)) for i, text in EDGE_CASE_ROWS],
    )
    doc_ids, offsets, lengths = zip(*stored_df.drop("ids").orderBy("start").collect())
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert offsets == tuple(accumulate(lengths[:-1], initial=0))

    write_token_files(no_documents, str(tmp_path / "none"), STORAGE_TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
