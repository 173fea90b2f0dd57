"""Tests for stores and work folders. The truncated commit file is synthetic test data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallywake.sources import store as store_module
from tallywake.sources.files import HadoopPath, WorkFolder, materialize, new_work_folder
from tallywake.sources.store import Store, Table
from tests.support import (
    assert_rows_equal,
    at,
    get_input_dirs,
    create_df,
    get_physical_plan,
)

SCHEMA = "k bigint, v bigint, note string"
VERSIONED_TABLE = Table(
    "latest", SCHEMA, key=("k",), version=("v",), partition="nvl(k div 100, -1)"
)
APPEND_ONLY_TABLE = Table("log", SCHEMA, key=("k",))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def upsert(spark, reopen):
    def upsert_and_commit(rows):
        store = reopen()
        store.upsert(VERSIONED_TABLE, create_df(spark, SCHEMA, rows))
        store.commit()

    return upsert_and_commit


def test_new_store_is_empty(reopen):
    assert reopen().read(VERSIONED_TABLE).columns == ["k", "v", "note"]
    assert_rows_equal(reopen().read(VERSIONED_TABLE), [])


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Store(spark, str(tmp_path / "store[1]"))


def test_upsert_keeps_highest_version_regardless_of_write_order(reopen, upsert):
    upsert(
        [
            (1, 5, "new"),
            (1, 4, "older"),
            (2, 1, "old"),
            (None, 1, "old"),
            (300, 1, "alone"),
        ]
    )
    upsert([(1, 3, "late"), (2, 2, None), (None, 2, "new")])
    expected = [(1, 5, "new"), (2, 2, None), (None, 2, "new"), (300, 1, "alone")]
    assert_rows_equal(reopen().read(VERSIONED_TABLE), expected)


def test_multi_table_writes_become_visible_atomically_on_commit(spark, reopen):
    rows = [(1, 1, "a")]
    writer = reopen()
    writer.upsert(
        VERSIONED_TABLE,
        writer.insert(APPEND_ONLY_TABLE, create_df(spark, SCHEMA, rows)),
    )
    pre_commit_snapshot = reopen()
    writer.commit()
    for table in (VERSIONED_TABLE, APPEND_ONLY_TABLE):
        assert_rows_equal(pre_commit_snapshot.read(table), [])
        assert_rows_equal(reopen().read(table), rows)


def test_rejects_conflicting_concurrent_commit(spark, reopen, upsert):
    stale_writer = reopen()
    stale_writer.upsert(VERSIONED_TABLE, create_df(spark, SCHEMA, [(1, 9, "lost")]))
    upsert([(1, 1, "kept")])
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert_rows_equal(reopen().read(VERSIONED_TABLE), [(1, 1, "kept")])
    assert len(reopen().unused_folders(VERSIONED_TABLE)) == 1


def test_compacts_small_folders_without_rewriting_large_folder(
    reopen, upsert, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 3)
    base_rows = [(k, 0, " ".join(str(k * n**5) for n in range(60))) for k in range(100)]
    upsert(base_rows)
    base_dirs = get_input_dirs(reopen().read(VERSIONED_TABLE))
    for version in range(1, 8):
        upsert([(0, version, "again"), (version, 1, "once")])

    df = reopen().read(VERSIONED_TABLE)
    assert base_dirs < get_input_dirs(df) and len(get_input_dirs(df)) <= 3
    assert_rows_equal(
        df, [(0, 7, "again"), *((k, 1, "once") for k in range(1, 8)), *base_rows[8:]]
    )


def test_compaction_avoids_shuffle_on_read_and_preserves_existing_snapshots(
    reopen, upsert
):
    upsert([(1, 1, "old"), (200, 1, "b")])
    upsert([(1, 2, "new")])
    store = reopen()
    before_df = store.read(VERSIONED_TABLE)
    store.compact(VERSIONED_TABLE)
    store.commit()
    after_df = reopen().read(VERSIONED_TABLE)
    assert "Exchange" in get_physical_plan(
        before_df
    ) and "Exchange" not in get_physical_plan(after_df)
    assert_rows_equal(before_df, [(1, 2, "new"), (200, 1, "b")])
    assert_rows_equal(after_df, [(1, 2, "new"), (200, 1, "b")])
    unused_dirs = [Path(folder) for folder in reopen().unused_folders(VERSIONED_TABLE)]
    obsolete_dirs = {
        file.parent for folder in unused_dirs for file in folder.rglob("*.parquet")
    }
    assert len(obsolete_dirs) == 2 and obsolete_dirs == get_input_dirs(
        before_df
    ) - get_input_dirs(after_df)


def test_lookups_prune_partitions(spark, reopen):
    schema = "k bigint, t timestamp_ntz"
    store = reopen()
    table = Table(
        "timed", schema, key=("k", "t"), partition="nvl(k div 100, -1)", time="t"
    )
    store.insert(
        table, create_df(spark, schema, [(k, at(0)) for k in (1, 2, 100, None)])
    )
    matched_df = store.matching(
        table, create_df(spark, schema, [(k, at(0)) for k in (1, 3, None, 900)])
    )
    assert {folder.name for folder in get_input_dirs(matched_df)} == {
        "part=0",
        "part=-1",
    }
    assert_rows_equal(matched_df, [(1, at(0)), (None, at(0))])


def test_small_upsert_does_not_cause_shuffle_on_read(reopen, upsert):
    upsert([(k, 1, "old") for k in range(50)])
    upsert([(1, 2, "new"), (2, 1, "replayed"), (3, 0, "late")])
    df = reopen().read(VERSIONED_TABLE)
    assert "hashpartitioning" not in get_physical_plan(df)
    assert_rows_equal(
        df, [(k, 2, "new") if k == 1 else (k, 1, "old") for k in range(50)]
    )


def test_finds_latest_commit_without_directory_listing(tmp_path, reopen, monkeypatch):
    monkeypatch.delattr(HadoopPath, "names_like")
    (commits_dir := tmp_path / "a store" / "_commits").mkdir(parents=True)
    for commit_number in range(1, 35):
        (commits_dir / f"{commit_number:012d}.json").write_text("[]")
        assert reopen().commit_number == commit_number


def test_ignores_incomplete_commit_file(tmp_path, reopen, upsert):
    upsert([(1, 1, "kept")])
    (tmp_path / "a store" / "_commits" / "000000000002.json.0a.draft").write_text("[{")
    assert_rows_equal(reopen().read(VERSIONED_TABLE), [(1, 1, "kept")])
    upsert([(1, 2, "next")])
    assert_rows_equal(reopen().read(VERSIONED_TABLE), [(1, 2, "next")])


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second
    assert str(Path(first).parent) == spark.conf.get("spark.checkpoint.dir")


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    df = materialize(create_df(spark, SCHEMA, [(1, None, "")]), "job")
    (folder,) = get_input_dirs(df)
    assert str(folder.parent) == spark.conf.get("spark.checkpoint.dir")
    assert_rows_equal(df, [(1, None, "")])


def test_remove_rejects_paths_outside_work_folder(spark, tmp_path):
    folder = WorkFolder(spark, "job")
    for outside_path in (
        str(tmp_path),
        f"{folder.path}/../other",
        f"{folder.path}-too",
    ):
        with pytest.raises(ValueError, match="does not lie in"):
            folder.remove(outside_path)


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=cluster_context), "job")
