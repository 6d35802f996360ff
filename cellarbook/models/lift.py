"""Promotion lift estimates: confidence interval, daily counterfactual and per-customer uplift."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.clock import days_between, local_date
from cellarbook.functions.numbers import sum_columns, total
from cellarbook.models.customers import audience_features, quantized_log1p
from cellarbook.models.regression import fit_linear, fit_logistic
from cellarbook.operators.audiences import assign_audience
from cellarbook.operators.facts import tag_periods
from cellarbook.operators.relational import beside, densify
from cellarbook.session import materialize
from cellarbook.settings import Promotion

_GROUPS = {
    "case_now": "is_case AND in_current",
    "case_prior": "is_case AND in_prior",
    "control_now": "NOT is_case AND in_current",
    "control_prior": "NOT is_case AND in_prior",
}

_CELLS_PER_BATCH = 256


def bootstrap_lift_interval(
    shipments: DataFrame,
    promotion: Promotion,
    num_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the incremental case revenue and its Poisson bootstrap confidence interval.

    Each order gets a Poisson(1) weight per resample, so n orders of equal revenue share one
    Poisson(n) weight. The cost therefore scales with distinct revenues rather than orders. Weights
    are seeded by the values they apply to, which makes the result independent of partitioning.
    """
    tagged = tag_periods(
        shipments, {"current": promotion.current, "prior": promotion.prior}
    )
    group_mask_sql = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(_GROUPS.values())
    )
    eligible_orders = tagged.filter("in_current OR in_prior").filter(
        "wine_revenue_cents != 0"
    )
    cells = eligible_orders.groupBy(
        F.expr(group_mask_sql).alias("groups"), "wine_revenue_cents"
    ).count()
    cells = cells.withColumn(
        "seed", F.xxhash64(F.lit(seed), "groups", "wine_revenue_cents")
    )
    group_names = list(_GROUPS)

    def sample_poisson(seeds: np.ndarray, mean: int) -> np.ndarray:
        """Draw one row of Poisson samples per seed by applying the inverse CDF to SplitMix64 hashes."""
        hashes = (
            seeds.view(np.uint64)[:, None]
            + np.arange(num_resamples + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
        )
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            hashes = (hashes ^ hashes >> shift) * multiplier
        half_width = 10 * math.isqrt(mean) + 10
        values = np.arange(max(mean - half_width, 0), mean + half_width)
        cumulative = np.exp(np.append(0, np.log(mean / values[1:]).cumsum())).cumsum()
        return values[0] + np.searchsorted(
            cumulative / cumulative[-1], hashes / 2.0**64
        )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        revenue = np.zeros((len(group_names), num_resamples + 1), np.int64)
        for batch in batches:
            group_masks, cents, counts, seeds = (
                column.to_numpy() for column in batch.columns
            )
            amounts = cents * (group_masks >> np.arange(len(group_names))[:, None] & 1)
            for count in np.unique(counts).tolist():
                indices = np.flatnonzero(counts == count)
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) / _CELLS_PER_BATCH)
                ):
                    weights = sample_poisson(seeds[chunk], count)
                    # Resample 0 is the original sample.
                    weights[:, 0] = count
                    revenue += amounts[:, chunk] @ weights
        yield pa.record_batch(
            [np.arange(num_resamples + 1), *revenue], ["resample", *group_names]
        )

    num_partitions = shipments.sparkSession.sparkContext.defaultParallelism
    partial_sums = cells.repartition(num_partitions).mapInArrow(
        resample_partition,
        ", ".join(f"{name} long" for name in ["resample", *group_names]),
    )
    lift = F.expr("case_now - try_divide(control_now, control_prior) * case_prior")
    estimates = (
        partial_sums.groupBy("resample")
        .agg(*sum_columns(*group_names))
        .withColumn("lift", lift)
    )
    tail_prob = (1 - confidence) / 2
    summary = estimates.agg(
        F.expr("max(lift) FILTER (WHERE resample = 0) AS incremental_cents"),
        F.percentile(
            F.expr("if(resample > 0, lift, NULL)"), [tail_prob, 1 - tail_prob]
        ).alias("bounds"),
    )
    bounds = F.when(F.col("incremental_cents").isNotNull(), F.col("bounds"))
    return summary.select(
        "incremental_cents", bounds[0].alias("low_cents"), bounds[1].alias("high_cents")
    )


def case_revenue_counterfactual(
    shipments: DataFrame, promotion: Promotion, train_end: date
) -> DataFrame:
    """Return actual and counterfactual daily case revenue from `train_end` to the promotion's end.

    The model is trained on earlier days, with non-case orders and the weekday as features. Returned
    days before the launch are a holdout, on which the lift should be noise around zero.
    """
    is_case = F.col("is_case")
    daily = shipments.groupBy(local_date("paid_at").alias("paid_date")).agg(
        total("wine_revenue_cents", is_case).alias("case_cents"),
        total("wine_revenue_cents", ~is_case).alias("control_cents"),
        F.count_if(~is_case).alias("control_orders"),
    )
    daily = materialize(daily)
    features = {
        "control_cents": F.col("control_cents"),
        "control_orders": F.col("control_orders"),
        **{f"weekday_{day}": F.weekday("paid_date") == day for day in range(7)},
    }
    model = fit_linear(
        daily.filter(F.col("paid_date") < train_end),
        features,
        F.col("case_cents"),
        ridge=0.02,
    )
    date_spine = shipments.sparkSession.tvf.explode(
        days_between(F.lit(train_end), F.lit(promotion.end))
    ).toDF("paid_date")
    predicted = F.greatest(model.value(features), F.lit(0.0))
    return densify(
        daily, date_spine, ["case_cents", "control_cents", "control_orders"]
    ).withColumns(
        {
            "is_holdout": F.col("paid_date") < promotion.start,
            "predicted_cents": predicted,
            "lift_cents": F.col("case_cents") - predicted,
        }
    )


def estimate_customer_uplift(
    shipments: DataFrame, directory: DataFrame, promotion: Promotion
) -> DataFrame:
    """Estimate the promotion's effect on case purchases for each customer with a dated shipment.

    A logistic regression predicts whether a shipped order is a case. It is trained on the promotion
    window and the same window a year earlier. Its features are the customer's audience and order history
    (before the launch and outside both windows), plus their interactions with the promotion flag. As in
    `diff_in_diff`, smaller orders are assumed to be unaffected, so higher odds mean incremental cases.

    - `baseline_rate` and `promoted_rate`: the probability of a case, without and with the promotion.
    - `uplift`: their difference, which can be used to rank customers.
    - `caused_share`: the share of the customer's cases that would not have been bought otherwise.
    - `incremental_cases`: that share of the `current_cases` they bought during the promotion.
    - `net_per_case_cents`: the margin on that share of an average case, minus the shipping revenue
      forgone on an average case. `worth_offering` is true where this is positive.
    """
    tagged = tag_periods(
        shipments.filter("customer_id != ''"),
        {"current": promotion.current, "prior": promotion.prior},
    )
    is_history = (F.col("paid_at") < promotion.current.start) & ~F.col("in_prior")
    period_filters = {
        "history": is_history,
        "prior": F.col("in_prior"),
        "current": F.col("in_current"),
    }
    customers = tagged.filter("paid_at IS NOT NULL").groupBy("customer_id")
    customers = customers.agg(
        *(
            F.count_if(condition).alias(f"{name}_orders")
            for name, condition in period_filters.items()
        ),
        *(
            F.count_if(condition & F.col("is_case")).alias(f"{name}_cases")
            for name, condition in period_filters.items()
        ),
        total("wine_revenue_cents", F.expr("is_case AND in_current")).alias(
            "current_case_cents"
        ),
        total("shipping_cents", F.expr("is_case AND in_current")).alias(
            "current_shipping_cents"
        ),
        total("shipping_cents", F.expr("is_case AND in_prior")).alias(
            "prior_shipping_cents"
        ),
    )
    customers = materialize(assign_audience(customers, directory))
    base_features = {
        "history_orders": quantized_log1p(F.col("history_orders")),
        "case_habit": quantized_log1p(F.col("history_cases"))
        - quantized_log1p(F.expr("history_orders - history_cases")),
        **audience_features(),
    }

    def build_features(is_promoted: Column) -> dict[str, Column]:
        treatment = is_promoted.cast("double")
        interactions = {
            f"promoted_{name}": treatment * feature.cast("double")
            for name, feature in base_features.items()
        }
        return {**base_features, "promoted": treatment, **interactions}

    outcomes = customers.selectExpr(
        "*",
        "stack(4, false, true, prior_cases, false, false, prior_orders - prior_cases, "
        "true, true, current_cases, true, false, current_orders - current_cases) AS (is_promoted, is_case, orders)",
    ).filter("orders > 0")
    model = fit_logistic(
        outcomes,
        build_features(F.col("is_promoted")),
        F.col("is_case"),
        0.005,
        F.col("orders"),
    )
    baseline = build_features(F.lit(False))
    promoted = build_features(F.lit(True))
    scored = customers.withColumns(
        {
            "baseline_rate": model.probability(baseline),
            "promoted_rate": model.probability(promoted),
            "caused_share": F.greatest(
                1 - F.exp(model.value(baseline) - model.value(promoted)), F.lit(0.0)
            ),
        }
    )
    case_averages = customers.selectExpr(
        f"{promotion.margin}D * try_divide(sum(current_case_cents), sum(current_cases)) AS profit",
        "try_divide(sum(prior_shipping_cents), sum(prior_cases)) AS charged_before",
        "try_divide(sum(current_shipping_cents), sum(current_cases)) AS charged_now",
    )
    net_profit_sql = "caused_share * profit - (charged_before - charged_now)"
    return beside(scored, case_averages).selectExpr(
        "customer_id",
        "audience",
        "current_cases",
        "baseline_rate",
        "promoted_rate",
        "promoted_rate - baseline_rate AS uplift",
        "caused_share",
        "current_cases * caused_share AS incremental_cases",
        f"{net_profit_sql} AS net_per_case_cents",
        f"{net_profit_sql} > 0 AS worth_offering",
    )
