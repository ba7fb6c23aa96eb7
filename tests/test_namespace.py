from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimhouse import Namespace
from claimhouse.runtime.scratch import materialize, get_checkpoint_folder
from claimhouse.sources import namespace as namespace_module
from claimhouse.sources.namespace import ConcurrentModificationError
from tests.support import assert_same_rows, make_df, rows_of, count_scanned_rows


def reopen_namespace(namespace):
    return Namespace(namespace.spark, namespace.location)


def test_replace_overwrites_rows_and_schema(spark, namespace):
    namespace.replace("t", make_df(spark, a=[1, 2]))
    namespace.replace("t", make_df(spark, b=["x"]))
    stored_df = reopen_namespace(namespace).read("t")
    assert (stored_df.dtypes, rows_of(stored_df)) == ([("b", "string")], [("x",)])


def test_replace_accepts_query_over_same_table(spark, namespace):
    original_df = namespace.replace("t", make_df(spark, a=[1]))
    namespace.replace("t", namespace.read("t").withColumn("a", F.col("a") + 1))
    assert (rows_of(original_df), rows_of(namespace.read("t"))) == ([(1,)], [(2,)])


def test_failed_write_preserves_existing_table(spark, namespace):
    namespace.replace("t", make_df(spark, a=[1]))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, 0).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        namespace.replace("t", failing_df.toDF("a"))
    assert rows_of(reopen_namespace(namespace).read("t")) == [(1,)]


def test_transaction_is_atomic(spark, namespace):
    with namespace.transaction():
        namespace.replace_all({"a": make_df(spark, x=[1]), "b": make_df(spark, x=[2])})
        assert reopen_namespace(namespace).tables() == []
    with pytest.raises(KeyboardInterrupt), namespace.transaction():
        namespace.drop("a")
        namespace.append("b", make_df(spark, x=[3]))
        namespace.set_note("done", True)
        raise KeyboardInterrupt
    for reader in (namespace, reopen_namespace(namespace)):
        assert reader.tables() == ["a", "b"]
        assert rows_of(reader.read("b")) == [(2,)]
        assert reader.note("done") is None


def test_upserts_overwrite_by_key_and_are_compacted(spark, namespace, monkeypatch):
    monkeypatch.setattr(namespace_module, "CHANGES_PER_MERGE", 2)
    expected = {}
    for batch in range(6):
        changes = {None: -batch, batch: None, batch + 1: batch}
        expected.update(changes)
        changes_df = make_df(spark, key=list(changes), value=list(changes.values()))
        namespace.upsert("t", changes_df, ["key"])
        assert_same_rows(reopen_namespace(namespace).read("t"), list(expected.items()))
    assert len({Path(file).parent for file in namespace.read("t").inputFiles()}) <= 4
    assert_same_rows(namespace.compact("t"), list(expected.items()))


def test_upsert_does_not_rewrite_table(spark, namespace):
    files = namespace.replace(
        "t", make_df(spark, key=[1, 2], value=[1, 2])
    ).inputFiles()
    namespace.upsert("t", make_df(spark, key=[2], value=[9]), ["key"])
    assert set(files) < set(namespace.read("t").inputFiles())


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_repeated_changes_do_not_rewrite_base_files(
    spark, namespace, monkeypatch, change
):
    monkeypatch.setattr(namespace_module, "CHANGES_PER_MERGE", 3)
    base_files = namespace.replace("t", make_df(spark, key=[-1])).inputFiles()
    for key in range(10):
        key_args = [["key"]] if change == "upsert" else []
        getattr(namespace, change)("t", make_df(spark, key=[key]), *key_args)
    stored_df = reopen_namespace(namespace).read("t")
    assert_same_rows(stored_df, [(key,) for key in range(-1, 10)])
    assert set(base_files) < set(stored_df.inputFiles())
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 3


def test_key_lookup_skips_most_rows_of_upserted_table(spark, namespace):
    unsorted_df = spark.range(1_000_000).select(
        (F.col("id") * 7919 % 1_000_000).alias("key"), "id"
    )
    namespace.upsert("t", unsorted_df.coalesce(1), ["key"])
    namespace.upsert("t", make_df(spark, key=[7919, -5], id=[-1, -2]), ["key"])
    matched_df = namespace.read(
        "t", only=make_df(spark, key=[0, 7919, 992_081, -5, None])
    )
    assert count_scanned_rows(matched_df) < 50_000
    assert_same_rows(matched_df, [(0, 0), (7919, -1), (992_081, 999_999), (-5, -2)])
    many_keys_df = spark.range(0, 1_000_000, 97).toDF("key")
    assert namespace.read("t", only=many_keys_df).count() == many_keys_df.count()


def test_replaced_folders_are_deleted_only_after_retention_period(
    spark, namespace, monkeypatch
):
    original_df = namespace.replace("t", make_df(spark, a=[1]))
    namespace.replace("t", make_df(spark, a=[2]))
    for seconds, remaining in ((0, 1), (59, 1), (60, 0)):
        assert rows_of(original_df.select("a")) == [(1,)]
        monkeypatch.setattr(
            namespace_module, "time", SimpleNamespace(monotonic=lambda: seconds)
        )
        namespace.release(retention_seconds=60)
        assert len(namespace.unused_folders()) == remaining


def test_concurrent_writer_is_rejected_until_reload(spark, namespace):
    other_writer = reopen_namespace(namespace)
    namespace.replace("a", make_df(spark, x=[1]))
    with pytest.raises(ConcurrentModificationError):
        other_writer.replace("b", make_df(spark, x=[2]))
    other_writer.reload()
    other_writer.replace("b", make_df(spark, x=[2]))
    assert reopen_namespace(namespace).tables() == ["a", "b"]


def test_cleanup_deletes_only_folders_written_by_current_run(spark, namespace):
    reopen_namespace(namespace).replace("earlier", make_df(spark, x=[1]))
    unmanaged_file = Path(namespace.location) / "notes.txt"
    unmanaged_file.write_text("not a table")
    run = reopen_namespace(namespace)
    run.replace("own", make_df(spark, x=[2]))
    run.drop("own", "earlier", "never_there")
    run.reset()
    run.release()
    assert run.tables() == []
    assert [Path(folder).name.partition("-")[0] for folder in run.unused_folders()] == [
        "earlier"
    ]
    assert unmanaged_file.exists()


@pytest.mark.parametrize("name", ["../outside", "a/b", "Upper", ""])
def test_invalid_table_names_are_rejected(spark, namespace, name):
    with pytest.raises(ValueError, match="table name"):
        namespace.replace(name, make_df(spark, x=[1]))


def test_missing_table_error_includes_table_name(namespace):
    with pytest.raises(LookupError, match="no table fact_claims"):
        namespace.read("fact_claims")


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(make_df(spark, x=[1])).inputFiles()
    assert files and all(get_checkpoint_folder(spark) in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
