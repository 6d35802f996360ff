"""Precompute order facts so the promotion, subsidy and send-time reports can skip the join."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from cellarbook.functions.clock import local_month
from cellarbook.settings import Rules
from cellarbook.sinks.shelf import OutputVersion, VersionedStore
from cellarbook.sources.shop import ORDER_FACTS, Shop


def store_order_facts(shop: Shop, folder: str) -> OutputVersion:
    """Join the exports once and write the facts partitioned by `paid_month` to allow partition pruning."""
    facts = shop.facts().withColumn("paid_month", local_month("paid_at"))
    with VersionedStore(shop.spark, folder).publish(rules=asdict(shop.rules)) as output:
        output.write(ORDER_FACTS, facts.hint("rebalance", "paid_month"), ["paid_month"])
    return output


def read_order_facts(output: OutputVersion, rules: Rules) -> DataFrame:
    """Read the output of `store_order_facts`, raising `ValueError` if it was built with different rules."""
    facts = output.read(ORDER_FACTS)
    if (stored_rules := Rules(**output.notes["rules"])) != rules:
        raise ValueError(
            f"the facts in {output.path} were stored under other rules: {stored_rules}"
        )
    return facts
