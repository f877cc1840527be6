"""Tests for store tables, catalog registration and the scratch directory."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coinassay import Store, Tables, schemas
from coinassay.jobs.backfill import backfill
from coinassay.jobs.load import RecordLoadBatch
from coinassay.jobs.publish import publish_analytics, read_release, write_release
from coinassay.operators.audit import latest_hour_snapshots
from coinassay.operators.reports import coin_history
from coinassay.sources import catalog, scratch
from coinassay.sources.filesystem import Location
from tests.compare import find_plan_lines
from tests.rows import (
    AS_OF_TIME,
    at_hour,
    coin,
    make_df,
    make_record,
    make_snapshot,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def export(spark, tmp_path) -> Tables:
    tables = {"coins": [coin("a")], "price_snapshots": [make_snapshot("a", 0)]}
    return Tables(spark, write_tables(tmp_path / "export", **tables))


def inject_write_failure(df):
    return df.filter(F.raise_error("disk full").isNull())


def compute_file_checksums(folder: str) -> dict:
    return {
        path: hashlib.md5(path.read_bytes()).digest() for path in Path(folder).iterdir()
    }


def test_missing_tables_read_as_empty_and_are_created_with_expected_schemas(store):
    assert store.coins().count() == store.snapshots().count() == 0
    store.create_missing_tables()
    tables = [store.coins(), store.snapshot_table.read(), store.labels(), store.runs()]
    assert [table.schema for table in tables] == list(schemas.STORE_TABLES.values())
    assert store.root.names() == sorted(schemas.STORE_TABLES)


def test_failed_write_preserves_previous_version(store):
    store.coin_table.replace(make_df(schemas.COINS, [coin("a")]))
    with pytest.raises(Exception, match="disk full"):
        store.coin_table.replace(inject_write_failure(store.coins()))
    assert collect_sorted_tuples(store.coins(), "coin_id") == [("a",)]

    previous_df = store.coins()
    store.coin_table.replace(previous_df.union(make_df(schemas.COINS, [coin("b")])))
    assert collect_sorted_tuples(store.coins(), "coin_id") == [("a",), ("b",)]
    assert collect_sorted_tuples(previous_df, "coin_id") == [("a",)]
    assert store.superseded_versions() == []
    superseded = [Path(path).name for path in store.superseded_versions(keep=1)]
    assert superseded == ["v0000000001", "v0000000002"]


def test_uncommitted_append_is_never_visible(store, monkeypatch):
    records = make_df(schemas.FEED_RECORDS, [make_record(1, 0, "a")])
    snapshots = make_df(schemas.SNAPSHOTS, [make_snapshot("a", 0, 99.0)])
    with monkeypatch.context() as patch:
        patch.setattr(Location, "rename_to", lambda *_: None)
        store.snapshot_table.append(snapshots)
    assert store.snapshots().count() == 0

    backfill(store, records)
    assert collect_sorted_tuples(store.snapshots(), "price_usd") == [(10.0,)]
    catalog.register_store(store, "survivor")
    assert store.spark.table("survivor.price_snapshots").count() == 1


def test_store_extends_export_without_modifying_it(spark, export, tmp_path):
    original_checksums = compute_file_checksums(export.folder)
    root = str(tmp_path / "store")
    records = make_df(
        schemas.FEED_RECORDS,
        [make_record(1, 0, "a", 99.0), make_record(2, 1, "b", 5.0)],
    )
    backfill(Store.from_export(export, root), records)

    reopened = Store(spark, root)
    assert collect_sorted_tuples(reopened.snapshots(), "coin_id", "price_usd") == [
        ("a", 10.0),
        ("b", 5.0),
    ]
    assert compute_file_checksums(export.folder) == original_checksums
    with pytest.raises(FileExistsError):
        Store.from_export(export, root)


def test_from_export_raises_when_export_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.from_export(
            Tables(spark, str(tmp_path / "mistyped")), str(tmp_path / "store")
        )


def test_time_filters_prune_date_partitions(store):
    snapshots = make_df(
        schemas.SNAPSHOTS, [make_snapshot("a", hour) for hour in (0, 1, 30, 31, 80)]
    )
    assert store.snapshot_table.append(snapshots) == 5
    batch = RecordLoadBatch(
        store,
        make_df(
            schemas.FEED_RECORDS, [make_record(1, 1, "b"), make_record(2, 80, "b")]
        ),
    )
    for df, expected_hours in [
        (
            store.snapshot_table.between(
                at_hour(1), at_hour(80), batch.extent.day_bits
            ),
            [1, 80],
        ),
        (coin_history(store.snapshots(), at_hour(31 + 7 * 24)), [31, 80]),
        (latest_hour_snapshots(store.snapshots()), [80]),
    ]:
        assert collect_sorted_tuples(df, "snapshot_timestamp") == [
            (at_hour(hour),) for hour in expected_hours
        ]
        assert "snapshot_date" in find_plan_lines(df, "PartitionFilters")[0]


def test_processing_later_hours_skips_export_and_unrelated_partitions(export, tmp_path):
    store = Store.from_export(export, str(tmp_path / "store"))
    store.snapshot_table.note_seed_end()
    assert collect_sorted_tuples(
        latest_hour_snapshots(store.newest_snapshots()), "snapshot_timestamp"
    ) == [(at_hour(0),)]
    assert (
        backfill(
            store, make_df(schemas.FEED_RECORDS, [make_record(1, 0, "a")])
        ).rows_inserted
        == 0
    )

    # Corrupt the files that should be skipped so that any attempt to read them fails.
    Path(export.path("price_snapshots")).write_bytes(b"unreadable")
    later_records = make_df(
        schemas.FEED_RECORDS, [make_record(n, n, "a") for n in (1, 30, 60, 61)]
    )
    assert backfill(store, later_records).rows_inserted == 4
    for file in Path(store.root.path).glob("*/*/snapshot_date=2026-04-0[12]/*.parquet"):
        file.write_bytes(b"unreadable")
    assert collect_sorted_tuples(
        latest_hour_snapshots(store.newest_snapshots()), "snapshot_timestamp"
    ) == [(at_hour(61),)]


def test_catalog_reflects_store_and_ignores_unrelated_tables(spark, export, tmp_path):
    store = Store.from_export(export, str(tmp_path / "store"))

    def register_and_count_rows() -> dict:
        catalog.register_store(store, "following")
        return {
            name: df.count()
            for name, df in catalog.list_tables(spark, "following").items()
        }

    expected = {
        "coins": 1,
        "price_snapshots": 1,
        "coin_classifications": 0,
        "run_log": 0,
    }
    assert register_and_count_rows() == expected
    publish_analytics(store, AS_OF_TIME)
    spark.range(1).write.saveAsTable("following.unrelated")
    assert register_and_count_rows() == expected

    # After a backfill, price_snapshots and run_log are views over their exported and appended tables.
    exported = {
        "price_snapshots_exported": 1,
        "run_log_exported": 0,
        "coin_classifications": 0,
    }
    for load_count, hour in enumerate([1, 50], start=1):
        backfill(store, make_df(schemas.FEED_RECORDS, [make_record(hour, hour, "b")]))
        appended = {
            "price_snapshots_appended": load_count,
            "run_log_appended": load_count,
        }
        assert register_and_count_rows() == exported | appended | {"coins": 2}
        assert spark.table("following.price_snapshots").count() == 1 + load_count
        assert spark.table("following.run_log").count() == load_count


def test_database_exposes_only_last_registered_store(spark, export, tmp_path):
    stores = {name: Store(spark, str(tmp_path / name)) for name in "bc"}
    for name, store in stores.items():
        store.snapshot_table.append(
            make_df(schemas.SNAPSHOTS, [make_snapshot(name, 0)])
        )
    stores["a"] = Store.from_export(export, str(tmp_path / "a"))
    for name in "bcab":
        catalog.register_store(stores[name], "reused")
        assert collect_sorted_tuples(
            spark.table("reused.price_snapshots"), "coin_id"
        ) == [(name,)]


def test_register_store_does_not_overwrite_managed_table(spark, store):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.coins")
    with pytest.raises(ValueError, match="occupied.coins"):
        catalog.register_store(store, "occupied")
    assert spark.table("occupied.coins").count() == 3


def test_release_is_visible_only_after_all_datasets_are_written(spark, tmp_path):
    folder = str(tmp_path / "releases")
    with pytest.raises(FileNotFoundError):
        read_release(spark, folder)
    write_release(folder, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="disk full"):
        write_release(
            folder, {"a": spark.range(5), "b": inject_write_failure(spark.range(5))}
        )
    assert {name: df.count() for name, df in read_release(spark, folder).items()} == {
        "a": 1,
        "b": 2,
    }


def make_stub_session(
    master: str, configured_dir: str | None, recorded_dirs: list
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: configured_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    recorded_dirs = []
    session = make_stub_session("yarn", "hdfs:///shared", recorded_dirs)
    assert scratch.scratch_path(session, "job").startswith("hdfs:///shared/")
    assert recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.ensure_checkpoint_dir(make_stub_session(master, None, []))
