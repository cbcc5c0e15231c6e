"""Test stored tables, documents and the shared scratch folder."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import create_df
from tillbook.errors import MissingInputError
from tillbook.operators import merge
from tillbook.sources import scratch
from tillbook.sources.stored import Store

SCHEMA = "month int, key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    stored_table = Store(spark, tmp_path).table("things", "month")
    stored_table.replace(
        create_df(spark, SCHEMA, [(1, "a", 1), (2, "b", 2), (None, None, 3)])
    )
    return stored_table


def content(df) -> set:
    return {tuple(row) for row in df.collect()}


def test_replace_overwrites_all_rows_without_affecting_existing_readers(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, SCHEMA, [(7, "z", 9)]))
    assert content(table.read()) == {(7, "z", 9)}
    assert snapshot_df.count() == 3
    stale_paths = {
        str(Path(urlparse(file).path).parent) for file in snapshot_df.inputFiles()
    }
    assert set(table.unused_paths()) == stale_paths


def test_failed_write_preserves_existing_table(spark, table):
    failing_df = spark.range(4).selectExpr(
        "1 AS month", "'k' AS key", "int(1 div (id - 2)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    original_files = table.read([2]).inputFiles()
    table.replace_partitions(
        create_df(spark, SCHEMA, [(1, "c", 4)]), [1, None], notes={"batch": 5}
    )
    assert content(table.read()) == {(1, "c", 4), (2, "b", 2)}
    assert table.read([2]).inputFiles() == original_files
    assert table.notes() == {"batch": 5}
    assert len(table.unused_paths()) == 2


def test_change_log_appends_small_batches_and_compacts_past_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(merge, "_MAX_RECENT_WRITES", 2)
    store, expected, row_counts = Store(spark), {}, []
    log = merge.ChangeLog(store, "log", create_df(spark, SCHEMA, []), ["key"])
    for batch_id, keys in enumerate(
        [[*"abcd", None], [None], [None, "e"], ["e"], ["a", "f"]]
    ):
        changes = [(1, key, batch_id) for key in keys]
        expected |= dict(zip(keys, changes))
        for _ in range(2):
            log.add(create_df(spark, SCHEMA, changes), batch_id)
        assert Counter(map(tuple, log.read().collect())) == Counter(expected.values())
        row_counts.append(store.table("log").read().count())
    assert row_counts == [5, 6, 8, 7, 7]


def test_empty_table_preserves_columns(spark, table):
    table.replace(create_df(spark, SCHEMA, []))
    assert table.read().columns == ["month", "key", "value"]
    assert table.read().count() == 0


def test_missing_table_or_document_error_includes_name(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(MissingInputError, match="absent"):
        store.table("absent").read()
    with pytest.raises(MissingInputError, match="absent"):
        store.document("absent").read()


def test_document_returns_latest_revision(spark, tmp_path):
    document = Store(spark, tmp_path).document("notes")
    for revision in range(1, 20):
        document.write({"revision": revision, "text": "é"})
        assert document.read() == {"revision": revision, "text": "é"}


def test_materialize_writes_to_shared_folder(spark):
    shared_path = urlparse(scratch.get_shared_folder(spark)).path
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(urlparse(file).path.startswith(shared_path) for file in files)


def test_materialized_batch_is_deleted_on_context_exit(spark):
    with scratch.materialized(spark, spark.range(3), "batch") as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def make_mock_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
    assert scratch.get_shared_folder(make_mock_session("local[2]", {})).startswith(
        "file:"
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_mock_session("yarn", {}))
