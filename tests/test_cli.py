"""End-to-end tests for CLI commands, chained as a scheduler would run them."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pytest

from cellarbook import Shop
from cellarbook.cli import main
from cellarbook.jobs.backfill import OrderHistory
from cellarbook.jobs.current_orders import CurrentOrders
from cellarbook.plans import promo_sql, timing_sql
from cellarbook.plans.shared_sql import (
    ORDER_FACT_CTES,
    IN_CURRENT_PERIOD,
    IN_PRIOR_PERIOD,
)
from cellarbook.sinks.shelf import VersionedStore
from cellarbook.sources.exports import (
    LINES_EXPORT_SCHEMA,
    ORDERS_EXPORT_SCHEMA,
    write_raw_export_csv,
)
from tests.build import make_campaign
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.messy import write_rows


@pytest.fixture
def run(spark, capsys, messy_dir, tmp_path):
    """Return a CLI runner that captures stdout, expanding DATA to the messy dataset and OUT to a temp directory."""

    def run_command(command, status=0):
        argv = [
            arg.replace("DATA", messy_dir).replace("OUT", str(tmp_path))
            for arg in command.split()
        ]
        assert main(argv, spark) == status
        return capsys.readouterr().out

    return run_command


def test_promo_pipeline_from_pages_through_csv_and_typed_tables(
    spark, run, messy_dir, tmp_path
):
    assert "with_shipping" in run(
        "export --data DATA --end 2026-09-02 --out OUT/both/export"
    )
    export_dir = VersionedStore(spark, f"{tmp_path}/both/export").latest().path
    run(
        f"type-exports --orders-csv {export_dir}/orders.csv --lines-csv {export_dir}/lines.csv --out OUT/typed"
    )
    report = json.loads(
        run(
            "promo --exports OUT/typed --promo-end 2026-08-16 --margin 0.5 --report OUT/promo"
        )
    )
    ((lift,),) = fetch_sql_rows(
        messy_dir, f"SELECT incremental_cents FROM ({promo_sql.PAGES_TO_PROMO_VERDICT})"
    )
    assert report["verdict"]["profit_cents"] == pytest.approx(0.5 * lift)
    single_command_output = run(
        "promo-from-pages --data DATA --end 2026-09-02 --promo-end 2026-08-16 --margin 0.5 --out OUT/both"
    )
    assert json.loads(single_command_output) == report


@pytest.mark.parametrize(
    ("publish", "snapshots"),
    [("actuals", "OUT/a"), ("stream actuals", "OUT/a/published")],
)
def test_dashboard_reads_published_actuals(run, publish, snapshots):
    run(f"{publish} --data DATA --out OUT/a")
    assert "behind" in run(
        f"dashboard --data DATA --snapshots {snapshots} --out OUT/board"
    )


def test_dry_run_prints_sections_without_writing(run, tmp_path):
    assert "audiences" in run("actuals --data DATA --dry-run --out OUT")
    assert not any(tmp_path.iterdir())


def test_dry_run_prints_all_rows_for_fifty_campaigns(run, tmp_path):
    campaigns = [
        make_campaign(campaign_id, "2026-07-14", "2026-07-25", "A")
        for campaign_id in range(50)
    ]
    write_rows(tmp_path / "campaigns.parquet", "campaigns", campaigns)
    output = run(
        "actuals --data DATA --table campaigns=OUT/campaigns.parquet --dry-run"
    )
    # Each campaign has 24 rows: 8 audiences, 1 SKU, 3 channels, 11 days and 1 total.
    assert len(output.splitlines()) == 1 + 50 * 24


def test_csv_and_date_options_apply_to_query_and_reports_commands(
    spark, run, messy_dir, tmp_path, caplog
):
    for table, schema, name in (
        ("export_orders", ORDERS_EXPORT_SCHEMA, "orders"),
        ("export_lines", LINES_EXPORT_SCHEMA, "order_items"),
    ):
        write_raw_export_csv(
            Shop(spark, messy_dir).table(table), schema, f"{tmp_path}/{name}.csv"
        )
    output = run(
        "query promo_cohort_funnel --csv-dir OUT --start 2025-06-01 --end 2025-08-16"
    )
    ((shipped_count,),) = fetch_sql_rows(
        messy_dir,
        f"WITH {ORDER_FACT_CTES} SELECT count(*) FROM shipped WHERE {IN_PRIOR_PERIOD}",
    )
    assert f"total\tall\t{shipped_count}\t" in output
    audit = json.loads(
        run(
            "reports --csv-dir OUT --start 2020-01-01 --end 2020-02-01 --report OUT/all"
        )
    )
    assert (
        list(audit["lacking_evidence"]) == ["baskets", "promo"]
        and audit["evidence"]["freight_orders"] > 0
    )
    assert "the promo report cannot be made" in caplog.text
    assert len(list(tmp_path.glob("all/*/*/report.json"))) == 5


def test_cli_options_are_passed_to_reports(run):
    july_args = "--start 2026-07-01 --end 2026-08-01"
    baskets = run(
        f"baskets --data DATA {july_args} --vintage 2015 --utc-offset 2 --report OUT/b"
    )
    assert (
        json.loads(baskets)["window"]["start"] == "2026-06-30T22:00:00+00:00"
        and "2015 magnums" in baskets
    )
    subsidy = json.loads(
        run("subsidy --data DATA --start 2025-03-01 --end 2025-09-01 --report OUT/s")
    )
    assert subsidy["prior"]["order_count"] == 0 < subsidy["current"]["order_count"]
    timing = json.loads(
        run(
            "send-time --data DATA --weekday 4 --recent-days 1 --as-of 2030-01-01 --report OUT/t"
        )
    )
    assert timing["weekday"] == "Friday" and "recent" not in [
        window["segment"] for window in timing["windows"]
    ]


def test_business_rule_options_are_passed_to_report(run, messy_dir):
    report = run(
        "promo --data DATA --promo-end 2026-08-16 --case-bottles 6 --summer-months 1 2 --report OUT"
    )
    expected = fetch_sql_rows(
        messy_dir,
        f"WITH {ORDER_FACT_CTES} SELECT count(*) FROM shipped WHERE bottles >= 6 AND {IN_CURRENT_PERIOD}",
    )
    assert [(json.loads(report)["cohort"]["case_orders"],)] == expected


def test_stored_facts_and_exports_produce_same_reports(run, caplog):
    run("order-facts --data DATA --out OUT/facts")
    facts_args = "--facts OUT/facts --table state_zones=DATA/state_zones.parquet"
    for report in ("promo --promo-end 2026-08-16", "send-time --as-of 2026-09-01"):
        assert run(f"{report} {facts_args} --report OUT/a") == run(
            f"{report} --data DATA --report OUT/b"
        )
    run("subsidy --facts OUT/facts --case-bottles 6 --report OUT/c", status=1)
    assert "stored under other rules" in caplog.text


def test_load_commands_write_tables(spark, run, tmp_path, caplog):
    audit_output = run(
        "backfill --data DATA --start 2026-06-01 --end 2026-08-17 --max-slices 1 --out OUT/history"
    )
    assert (
        "2 slices are left" in caplog.text
        and "2026-07\twith_shipping\t0\ttrue" in audit_output
    )
    assert (
        OrderHistory(spark, f"{tmp_path}/history")
        .orders()
        .select("paid_month")
        .distinct()
        .count()
        == 1
    )
    assert "magnums" in run(
        "baskets --history OUT/history --start 2026-06-10 --end 2026-06-30 --report OUT/baskets"
    )
    run(
        "upsert-orders --table order_versions=DATA/order_versions.parquet --out OUT/current"
    )
    assert not CurrentOrders(spark, f"{tmp_path}/current").read().isEmpty()
    for command, table in (("audiences", "members"), ("buyer-sketches", "sketches")):
        run(f"{command} --data DATA --out OUT/{command}")
        assert (
            not VersionedStore(spark, f"{tmp_path}/{command}")
            .latest()
            .read(table)
            .isEmpty()
        )


def test_named_query_is_printed_or_published(spark, run, messy_dir, tmp_path):
    assert "self_serve_orders" in run("query channel_mix --data DATA")
    run("query channel_mix --data DATA --out OUT")
    assert_matches_sql(
        VersionedStore(spark, str(tmp_path)).latest().read("channel_mix"),
        messy_dir,
        timing_sql.CHANNEL_MIX,
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "baskets --data DATA --start 2020-01-01 --end 2020-02-01 --report OUT",
            "no magnums were sold",
        ),
        (
            "promo --data DATA --promo-start 2020-01-01 --promo-end 2020-02-01 --report OUT",
            "no case paid full",
        ),
        ("promo --data DATA --margin 7 --report OUT", "the margin must be"),
        ("subsidy --data OUT/nowhere --report OUT", "Path does not exist"),
        ("subsidy --exports OUT --report OUT", "nothing has been published"),
        ("query channel_mix --data DATA --start 2026-01-01", "takes no start or end"),
        ("actuals --data DATA", "needs an output folder"),
        ("audiences --table people=DATA --out OUT", "unknown table people"),
        ("stream load-alarm --feed export_lines=DATA --out OUT", "reads order_pages"),
    ],
)
def test_failed_command_logs_reason(run, caplog, command, message):
    assert run(command, status=1) == ""
    assert message in caplog.text


def test_package_runs_as_main_module():
    command = [sys.executable, "-m", "cellarbook", "promo", "--help"]
    assert "--promo-start" in subprocess.check_output(
        command, text=True, cwd=Path(__file__).parents[1]
    )
