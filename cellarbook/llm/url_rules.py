"""Apply URL allow and block rules with a sort-merge range join, using only built-in Spark functions.

With its labels reversed, a host is a prefix of all its subdomains, just as a path is of its subpaths.
Each prefix covers an interval of sorted keys, and these intervals nest. Rules and URLs are sorted together,
and a sweep line tracks the stack of active rules: first over hosts, then over the paths of the matched hosts.
Rules are never broadcast or cross-joined with URLs, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# This byte never occurs in UTF-8, so a key with it appended sorts after every string with that prefix.
_HIGH_SENTINEL = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    exploded = spark.range(0, 1, 1, 1).select(F.explode(rules_array).alias("rule"))
    return exploded.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, `host`, `path`, matching `rule` and `verdict` (null and `default` if unmatched).

    The host runs from the first `://` up to `/`, `?` or `#` and is ASCII-lowercased. The path continues
    up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, then the longer host, then `block`.
    A null rule path is treated as empty, and rules without a host or verdict are ignored.

    Rows are deduplicated by id, host and path. Other columns are ignored.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    urls = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _reversed_host_key(_ascii_lower(F.col("host"))).alias("site"),
        F.expr("nvl(path, '') AS path"),
        "verdict",
    )

    host_prefixes = rules.selectExpr("site AS key", "'' AS label")
    host_matches = _match_prefixes(
        urls.withColumn("key", _reversed_host_key(F.col("host"))), host_prefixes
    )
    per_site = host_matches.withColumn("site", F.explode_outer("stack.key")).drop(
        "stack"
    )
    path_key = F.concat_ws("/", F.coalesce("site", F.lit("")), "path").alias("key")
    rule_matches = _match_prefixes(
        per_site.withColumn("key", path_key),
        rules.select(path_key, F.col("verdict").alias("label")),
    )

    longest_match = F.try_element_at("stack", F.lit(-1))
    rule_host = F.right("host", F.length("site") - 1)
    rule_path = F.substr(longest_match["key"], F.length("site") + 2)
    rule = F.concat(rule_host, rule_path)
    candidate = F.struct(
        F.length(rule),
        F.length("site"),
        rule.alias("rule"),
        longest_match["label"].alias("verdict"),
    )
    best_matches = rule_matches.groupBy("id", "host", "path").agg(
        F.max(candidate).alias("winner")
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return best_matches.select(
        F.col("id").alias(id_column), "host", "path", "winner.rule", verdict
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _reversed_host_key(host: Column) -> Column:
    """`www.example.net` as `net.example.www.`. The last dot keeps `example` from matching `examples`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` of the `prefixes` (each a `key` and `label`) matching each probe's `key`, shortest first.

    Active prefixes differ in length or label, so the stack is a bitset with one slot per (length, label)
    pair: at most twice the length of the longest rule. An interval's start sets its bit and its end clears
    it. Events are range-partitioned evenly, splitting hot keys if needed, and each partition starts from
    the bits left set by the preceding partitions.
    """
    slot_keys = sorted(
        prefixes.select(F.length("key"), "label").distinct().collect()
    ) or [(0, "")]
    slots = F.array(
        *(
            F.struct(F.lit(size).alias("size"), F.lit(label).alias("label"))
            for size, label in slot_keys
        )
    )
    bitset_columns = [
        f"bits_{index}" for index in range(math.ceil(len(slot_keys) / 64))
    ]

    start = F.col("key").cast("binary")
    slot_key = F.struct(F.length("key").alias("size"), "label")
    bounds = prefixes.distinct().select(
        F.explode(F.array(start, F.concat(start, F.lit(_HIGH_SENTINEL)))).alias(
            "position"
        ),
        (F.array_position(slots, slot_key) - 1).cast("int").alias("slot"),
    )
    toggles = (
        f"if(slot DIV 64 = {index}, shiftleft(1L, slot % 64), 0) AS {name}"
        for index, name in enumerate(bitset_columns)
    )
    probe_events = probes.withColumns({"position": start, "visitor": F.xxhash64("*")})
    # Interval bounds have a null `visitor`, so they sort before probes at the same position.
    sort_keys = ("position", "visitor")
    events = probe_events.unionByName(
        bounds.selectExpr("position", *toggles), allowMissingColumns=True
    )
    events = materialize(
        events.repartitionByRange(*sort_keys).withColumn(
            "range", F.spark_partition_id()
        )
    )

    partition_toggles = events.groupBy("range").agg(
        *(F.bit_xor(name).alias(name) for name in bitset_columns)
    )
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_bits = partition_toggles.select(
        "range",
        *(
            F.bit_xor(name).over(preceding_partitions).alias(name)
            for name in bitset_columns
        ),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sweep_state = events.unionByName(initial_bits, allowMissingColumns=True)
    sweep_state = sweep_state.withColumn(
        "open",
        F.array(*(F.bit_xor(name).over(running_window) for name in bitset_columns)),
    )

    active = F.filter(
        slots,
        lambda _, slot: F.getbit(F.col("open")[F.shiftright(slot, 6)], slot % 64) == 1,
    )
    stack = F.transform(
        active, lambda slot: slot.withField("key", F.left("key", slot["size"]))
    )
    return sweep_state.filter("visitor IS NOT NULL").select(
        *probes.columns, stack.alias("stack")
    )
