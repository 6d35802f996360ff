"""Tests for publishing, upserts and temporary storage, including interrupted runs."""

from __future__ import annotations

from pathlib import Path

import pytest

from cellarbook import Shop
from cellarbook.files import Folder
from cellarbook.jobs.current_orders import CurrentOrders
from cellarbook.session import (
    release_materialized,
    materialize,
    temporary_defaults,
    tune_session,
)
from cellarbook.sinks import reports
from cellarbook.sinks.keyed import KeyedTable
from cellarbook.sinks.shelf import VersionedStore
from tests.build import make_df, item, table, make_order_version
from tests.compare import rows
from tests.stops import Stopped, stop_before_recording


def test_readers_see_last_committed_snapshot(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    with store.publish(source="first") as snapshot:
        snapshot.write("numbers", spark.range(1))
    with pytest.raises(Stopped), store.publish(source="second") as snapshot:
        snapshot.write("numbers", spark.range(2))
        raise Stopped
    latest = VersionedStore(spark, str(tmp_path)).latest()
    assert (latest.notes, rows(latest.read("numbers"))) == ({"source": "first"}, [(0,)])


def test_concurrent_writer_cannot_overwrite_committed_snapshot(spark, tmp_path):
    with pytest.raises(FileExistsError), VersionedStore(spark, str(tmp_path)).publish(
        writer="slow"
    ):
        with VersionedStore(spark, str(tmp_path)).publish(writer="fast"):
            pass
    assert VersionedStore(spark, str(tmp_path)).latest().notes == {"writer": "fast"}


def test_folder_only_deletes_paths_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_made("theirs")
    assert (tmp_path / "theirs").exists()


def test_keyed_table_compacts_recent_versions_and_deletes_only_those_it_wrote(
    spark, tmp_path
):
    def upsert(keyed_table, batch_id):
        keyed_table.upsert(
            make_df(
                spark, "key int, batch int", [(0, batch_id), (batch_id + 1, batch_id)]
            ),
            batch_id,
        )

    upsert(KeyedTable(spark, str(tmp_path), ["key"]), 0)
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2)
    for batch_id in range(1, 6):
        upsert(reopened_table, batch_id)
    assert rows(reopened_table.read()) == [
        (0, 5),
        *((batch_id + 1, batch_id) for batch_id in range(6)),
    ]
    assert rows(
        reopened_table.read(matching=make_df(spark, "key int", [(0,), (0,), (99,)]))
    ) == [(0, 5)]
    assert VersionedStore(spark, str(tmp_path)).numbers() == [0, 3, 4, 5]
    assert rows(VersionedStore(spark, str(tmp_path)).latest().read("merged")) == [
        (0, 5),
        (5, 4),
        (6, 5),
    ]
    with pytest.raises(RuntimeError, match="checkpoint"):
        reopened_table.has_batch(0)


def test_upsert_replaces_entire_order_only_for_higher_version(spark, tmp_path):
    def upsert(*versions):
        CurrentOrders(spark, str(tmp_path)).upsert(
            table(spark, "order_versions", versions)
        )

    def read_current_orders():
        return rows(
            CurrentOrders(spark, str(tmp_path)).summary(),
            "order_id",
            "version_id",
            "paid_at",
            "revenue_cents",
        )

    initial_versions = (
        make_order_version(5, "o1", "2026-07-01", item("A", 1, 100)),
        make_order_version(7, "o2", None),
        make_order_version(2, "", None),
    )
    upsert(*initial_versions)
    upsert(
        make_order_version(6, "o1", None, item("A", 2, 100)),
        make_order_version(3, "o2", "2026-07-01", item("A", 9, 100)),
    )
    upsert(*initial_versions)
    with stop_before_recording("table"), pytest.raises(Stopped):
        upsert(make_order_version(9, "o1", None))
    assert read_current_orders() == [("o1", 6, None, 200), ("o2", 7, None, 0)]
    assert rows(CurrentOrders(spark, str(tmp_path)).quarantine(), "version_id") == [
        (2,)
    ]


def test_report_round_trips_lists_of_any_length_in_order(spark, tmp_path):
    def make_listing(length):
        return reports.listing(
            spark.range(length).selectExpr("-id AS id", "if(id = 0, NULL, 'é') AS a"),
            "id",
        )

    with VersionedStore(spark, str(tmp_path)).publish() as snapshot:
        reports.write_report(
            snapshot,
            {
                "none": make_listing(0),
                "nested": {"one": make_listing(1)},
                "many": make_listing(300_000),
            },
        )
    report = reports.read_report(snapshot)
    assert (report["none"], report["nested"]) == ([], {"one": [{"id": 0, "a": None}]})
    assert report["many"][:-1] == [
        {"id": row_id, "a": "é"} for row_id in range(-299_999, 0)
    ]


def test_release_materialized_deletes_files(spark):
    materialized_df = materialize(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    release_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)


def test_reading_shop_does_not_modify_session_config(spark, messy_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Shop(session, messy_dir).facts()
    assert session.conf.getAll == original_conf


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(
        tmp_path in Path(file.removeprefix("file://")).parents for file in files
    )


def test_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    unset_key = "cellarbook.test"
    session.conf.set(explicit_key, "false")
    with temporary_defaults(
        tune_session(session), {explicit_key: "true", unset_key: "on"}
    ):
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "false",
            "on",
        )
    assert (session.conf.get(explicit_key), session.conf.get(unset_key, None)) == (
        "false",
        None,
    )


def test_adaptive_broadcast_threshold_stays_unset_when_broadcasts_are_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        tune_session(session).conf.get(
            "spark.sql.adaptive.autoBroadcastJoinThreshold", None
        )
        is None
    )
