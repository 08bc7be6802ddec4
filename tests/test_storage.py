"""Tests for the transactional table store and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import collect_sorted_rows
from tillstar.storage import workspace
from tillstar.storage.store import Store, Table

STOCK = Table("stock", {"item": "int", "month": "int"}, key=("item",), period="month")
NOTES = Table("notes", {"item": "int"}, key=("item",), extras={"note": "string"})


def stock(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} t(item, month)")


def test_changes_become_visible_atomically_on_commit(spark, target):
    store = Store(spark, target)
    store.append(STOCK, stock(spark, (1, 201101)))
    store.append(NOTES, spark.sql("SELECT 1 AS item"))
    store.state["batch"] = 1
    before_commit = Store(spark, target)
    assert (
        collect_sorted_rows(before_commit.read(STOCK)),
        collect_sorted_rows(before_commit.read(NOTES)),
        before_commit.state,
    ) == ([], [], {})

    store.commit()
    after_commit = Store(spark, target)
    assert collect_sorted_rows(after_commit.read(STOCK)) == [(1, 201101)]
    assert collect_sorted_rows(after_commit.read(NOTES, extras=True)) == [(1, None)]
    assert after_commit.state == {"batch": 1}


def test_delete_rewrites_nothing_and_purge_rewrites_only_affected_folders(
    spark, target
):
    store = Store(spark, target)
    store.append(STOCK, stock(spark, (1, 201101), (2, 201102), (3, 201102)))
    store.commit()
    january_folder, february_folder = store.folders(STOCK)
    snapshot_df = store.read(STOCK)

    store.delete(STOCK, spark.sql("SELECT 2 AS item"))
    assert store.folders(STOCK) == [january_folder, february_folder]
    assert collect_sorted_rows(store.read(STOCK), "item") == [(1,), (3,)]
    store.purge(STOCK)
    store.commit()
    assert january_folder in store.folders(
        STOCK
    ) and february_folder not in store.folders(STOCK)
    assert collect_sorted_rows(store.read(STOCK), "item") == [(1,), (3,)]
    assert snapshot_df.count() == 3


def test_deleted_key_can_be_reinserted(either, target):
    store = Store(either, target)
    store.append(STOCK, stock(either, (1, 201101), (2, 201101)))
    store.delete(STOCK, either.sql("SELECT 1 AS item"))
    store.append(STOCK, stock(either, (1, 201102)))
    assert collect_sorted_rows(store.read(STOCK)) == [(1, 201102), (2, 201101)]
    store.merge(STOCK, store.folders(STOCK))
    assert collect_sorted_rows(store.read(STOCK)) == [(1, 201102), (2, 201101)]


def test_compaction_merges_fragmented_partitions_and_preserves_rows(spark, target):
    store = Store(spark, target)
    for row in [(1, 201101), (2, 201102), (3, 201102), (4, 201102)]:
        store.append(STOCK, stock(spark, row))
    january_folder = store.folders(STOCK)[0]
    rows_before = collect_sorted_rows(store.read(STOCK))
    store.compact(STOCK, max_folders=2)
    assert len(store.folders(STOCK)) == 2 and january_folder in store.folders(STOCK)
    assert collect_sorted_rows(store.read(STOCK)) == rows_before


def test_upserted_table_returns_latest_rows_before_and_after_merge(spark, target):
    table = Table(
        "levels", STOCK.columns, ("item",), upserted=True, present_if="month > 0"
    )
    for rows in [[(1, 1), (2, 1), (3, 1)], [(1, 2)], [(2, 0)]]:
        store = Store(spark, target)
        store.append(table, stock(spark, *rows))
        store.commit()
    for folders_to_merge in ([], store.folders(table)[1:]):
        store.merge(table, folders_to_merge)
        assert collect_sorted_rows(store.read(table)) == [(1, 2), (3, 1)]
        assert collect_sorted_rows(
            store.read_matching(table, spark.sql("VALUES 1, 2 t(item)"))
        ) == [(1, 2)]


def test_read_matching_prunes_partitions(spark, target):
    store = Store(spark, target)
    store.append(STOCK, stock(spark, (1, 201101), (2, 201102), (3, 201103)))
    matched_df = store.read_matching(STOCK, spark.sql("VALUES 201101, 201103 t(month)"))
    assert collect_sorted_rows(matched_df, "item") == [(1,), (3,)]
    assert not any("201102" in path for path in matched_df.inputFiles())


def test_store_opens_latest_version_after_each_commit(spark, target):
    for version in range(10):
        store = Store(spark, target)
        assert store.version == store.state.get("commits", 0) == version
        store.state["commits"] = version + 1
        store.commit()


def test_concurrent_commit_is_rejected(spark, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    first_writer.state["writer"], second_writer.state["writer"] = 1, 2
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert Store(spark, target).state == {"writer": 1}


def test_replace_preserves_unrelated_files_in_target(spark, tmp_path):
    unrelated_file = tmp_path / "notes" / "keep.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    store = Store(spark, str(tmp_path))
    store.replace(NOTES, spark.sql("SELECT 1 AS item"))
    store.replace(NOTES, spark.sql("SELECT 2 AS item"))
    assert collect_sorted_rows(store.read(NOTES)) == [(2,)]
    assert unrelated_file.read_text() == "mine"


def make_session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_workspace_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert workspace.new_folder(session, "load").startswith("hdfs:///work/")
    assert checkpoint_dirs == ["hdfs:///work"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_session_stub(master, {})[0])


def test_local_session_falls_back_to_temp_dir():
    assert Path(workspace.shared_folder(make_session_stub("local[2]", {})[0])).is_dir()
