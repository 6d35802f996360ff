"""Check that task failures and retries, such as after executor loss, do not affect results."""

from __future__ import annotations

from pyspark import TaskContext

from cellarbook import Shop
from cellarbook.jobs.export import export_order_history
from cellarbook.operators import graphs
from cellarbook.plans import ingest_sql
from cellarbook.plans.ingest import EXPORTED_HISTORY
from cellarbook.session import materialize_counting
from tests.compare import assert_matches_sql


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_rows_from_failed_attempt_are_not_materialized_or_counted(spark):
    materialized, count = materialize_counting(
        fail_first_task_attempt(spark.range(0, 100_000, 1, 4)), "true"
    )
    assert count == materialized.count() == 100_000


def test_export_recovers_from_task_failures(spark, messy_dir, tmp_path):
    shop = Shop(
        spark,
        order_pages=fail_first_task_attempt(
            Shop(spark, messy_dir).table("order_pages")
        ),
    )
    snapshot = export_order_history(shop, EXPORTED_HISTORY, str(tmp_path))
    assert_matches_sql(
        snapshot.read("load_checks"), messy_dir, ingest_sql.ORDER_HISTORY_EXPORT
    )


def test_iterative_job_does_not_rely_on_executor_storage(spark, messy_dir, capsys):
    chains = graphs.resolve_cursor_chains(
        graphs.page_cursors(
            fail_first_task_attempt(Shop(spark, messy_dir).table("order_pages"))
        )
    )
    chains.explain()
    plan = capsys.readouterr().out
    assert (
        "InMemory" not in plan.replace("InMemoryFileIndex", "")
        and "ExistingRDD" not in plan
    )
    assert_matches_sql(chains, messy_dir, ingest_sql.PAGE_CURSOR_WALK)
