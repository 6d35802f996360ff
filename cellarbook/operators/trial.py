"""A/B test analysis of the one-dollar shipping offer: lift relative to a control group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.numbers import or_zero, sum_over, total
from cellarbook.functions.text import or_blank
from cellarbook.functions.wine import is_wine
from cellarbook.operators.audiences import assign_audience
from cellarbook.operators.facts import with_order_flags, filter_paid
from cellarbook.operators.orders import item_revenue, item_units
from cellarbook.operators.relational import ALL
from cellarbook.operators.subsidy import assign_subsidy_bands
from cellarbook.settings import Promotion, Rules
from cellarbook.sources.exports import filter_by_periods

MEASURES = ("cases", "case_cents", "other_cents", "subsidy_cents", "net_cents")

# Critical value of the standard normal distribution for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def get_trial_customers(offers: DataFrame) -> DataFrame:
    """Deduplicate offers by customer, keeping the `offered` flag from the lowest `offer_id`."""
    valid_offers = offers.filter("customer_id != ''")
    return valid_offers.groupBy("customer_id").agg(
        F.min_by("offered", "offer_id").alias("offered")
    )


def compute_customer_outcomes(
    offers: DataFrame,
    orders: DataFrame,
    rate_card: DataFrame,
    trial: Promotion,
    rules: Rules = Rules(),
) -> DataFrame:
    """Compute `MEASURES` for each customer in `get_trial_customers` from their paid orders during the trial.

    The measures are shipped cases, their wine revenue, wine revenue from all other orders, the shipping
    subsidy against rates from `build_modal_rate_card`, and the wine margin net of that subsidy. Orders are
    deduplicated, and customers without orders get zeros. Returns no rows if the rate card is empty.
    """
    wine_items = F.filter(
        "order_items",
        lambda item: is_wine(or_blank(item["product_title"]), rules.non_wine_words),
    )
    trial_orders = filter_by_periods(
        filter_paid(orders).filter("customer_id != ''"), [trial.current]
    ).select(
        "order_key",
        "customer_id",
        "paid_at",
        or_blank("ship_to_state_code").alias("state"),
        or_zero("shipping_cents").alias("shipping_cents"),
        or_zero(sum_over(wine_items, lambda item: or_zero(item_units(item)))).alias(
            "bottles"
        ),
        or_zero(sum_over(wine_items, lambda item: or_zero(item_revenue(item)))).alias(
            "wine_cents"
        ),
    )
    is_shipped_case = F.expr("is_shipped AND is_case")
    priced = assign_subsidy_bands(
        with_order_flags(trial_orders.distinct(), rules), rate_card
    )
    customer_totals = priced.groupBy("customer_id").agg(
        F.count_if(is_shipped_case).alias("cases"),
        total("wine_cents", is_shipped_case).alias("case_cents"),
        total("wine_cents", ~is_shipped_case).alias("other_cents"),
        total("subsidy_cents", F.col("is_shipped")).alias("subsidy_cents"),
    )
    customers = get_trial_customers(offers).filter(
        rate_card.agg(F.count("*") > 0).scalar()
    )
    outcomes = customers.join(customer_totals, "customer_id", "left").fillna(
        0, list(MEASURES[:-1])
    )
    return outcomes.withColumn(
        "net_cents",
        trial.margin * F.expr("case_cents + other_cents") - F.col("subsidy_cents"),
    )


def estimate_trial_lift(outcomes: DataFrame, directory: DataFrame) -> DataFrame:
    """Estimate group means and `lift` with a 95% confidence interval per `measure`, overall and by audience.

    `incremental` is the total lift across all offered customers. An empty group has a null mean, and the
    confidence interval requires at least two customers in each group.
    """
    groups = {"offered": F.col("offered"), "control": ~F.col("offered")}
    segment = F.explode(
        F.array(F.lit(ALL), F.concat(F.lit("audience:"), "audience"))
    ).alias("segment")
    measure_columns = (F.col(name).cast("double") for name in MEASURES)
    segmented = assign_audience(outcomes, directory).select(
        segment, "offered", *measure_columns
    )
    unpivoted = segmented.unpivot(
        ["segment", "offered"], list(MEASURES), "measure", "value"
    )
    summary = unpivoted.groupBy("segment", "measure").agg(
        *(
            agg_func(F.when(in_group, F.col("value"))).alias(f"{group}_{statistic}")
            for statistic, agg_func in (
                ("customers", F.count),
                ("mean", F.avg),
                ("variance", F.var_samp),
            )
            for group, in_group in groups.items()
        )
    )
    lift = F.expr("offered_mean - control_mean")
    standard_error = F.sqrt(
        sum(F.try_divide(f"{group}_variance", f"{group}_customers") for group in groups)
    )
    lift_metrics = {
        "lift": lift,
        "incremental": lift * F.col("offered_customers"),
        "lift_low": lift - Z_SCORE_95 * standard_error,
        "lift_high": lift + Z_SCORE_95 * standard_error,
    }
    return summary.withColumns(lift_metrics).drop(
        "offered_variance", "control_variance"
    )
