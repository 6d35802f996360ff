"""Customer models: campaign response prediction and segmentation by purchasing behaviour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.numbers import sum_columns
from cellarbook.functions.wine import SELF_SERVE_CHANNELS
from cellarbook.models.regression import fit_logistic
from cellarbook.operators.actuals import campaign_lines
from cellarbook.operators.audiences import DECLARED_AUDIENCES, assign_audience
from cellarbook.operators.facts import filter_paid
from cellarbook.operators.relational import salted_lookup
from cellarbook.session import materialize


def quantized_log1p(count: Column) -> Column:
    """Return ln(1 + count) rounded to the nearest 0.25, so that many customers share a training example."""
    return F.rint(F.log1p(count) * 4) / 4


def audience_features() -> dict[str, Column]:
    """Return features over `assign_audience` output: a membership flag and one flag per declared audience."""
    flags = {
        f"audience_{audience}": F.col("audience") == audience
        for audience in DECLARED_AUDIENCES
    }
    return {"is_member": F.col("is_member"), **flags}


def with_offer_flags(
    orders: DataFrame, offer_lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Flag orders that have `offer_lines` paid before `cutoff` (`early_offer`) or at or after it (`late_offer`)."""
    is_early = F.col("paid_at") < cutoff
    flags = (
        F.bool_or(is_early).alias("early_offer"),
        F.bool_or(~is_early).alias("late_offer"),
    )
    return salted_lookup(
        orders, offer_lines.groupBy("order_id").agg(*flags), "order_id"
    )


def predict_campaign_response(
    orders: DataFrame,
    lines: DataFrame,
    campaigns: DataFrame,
    directory: DataFrame,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=120),
    num_training_cutoffs: int = 2,
) -> DataFrame:
    """Predict the probability that each customer known at `cutoff` makes a campaign purchase after it.

    The model is trained on `num_training_cutoffs` earlier cutoffs, one `horizon` apart, using point-in-time
    features labelled by whether the customer responded within the horizon. No data that is undated or dated
    at or after `cutoff` leaks into the score. `responded` holds the actual outcome, for evaluation.
    """
    paid_orders = with_offer_flags(
        filter_paid(orders).filter("customer_id != ''"),
        campaign_lines(lines, campaigns),
        cutoff,
    )

    def build_snapshot(as_of: datetime, responded: Column) -> Column:
        is_past = F.col("paid_at") < as_of
        last_order_ts = F.max(F.when(is_past, F.unix_seconds("paid_at")))
        return F.struct(
            F.lit(as_of < cutoff).alias("is_rehearsal"),
            F.count_if(is_past).alias("past_orders"),
            F.count_if(is_past & F.col("early_offer")).alias("past_responses"),
            F.count_if(is_past & F.col("channel").isin(*SELF_SERVE_CHANNELS)).alias(
                "self_serve_orders"
            ),
            F.floor(
                (as_of.timestamp() - last_order_ts) / timedelta(days=30).total_seconds()
            ).alias("idle_months"),
            (F.count_if(responded) > 0).alias("responded"),
        )

    snapshots = [build_snapshot(cutoff, F.col("late_offer"))]
    for as_of in (
        cutoff - horizon * step for step in range(1, num_training_cutoffs + 1)
    ):
        in_horizon = (F.col("paid_at") >= as_of) & (F.col("paid_at") < as_of + horizon)
        snapshots.append(build_snapshot(as_of, F.col("early_offer") & in_horizon))
    customers = assign_audience(
        paid_orders.groupBy("customer_id").agg(F.array(*snapshots).alias("standings")),
        directory,
    )
    examples = customers.select(
        "customer_id", "audience", "is_member", F.inline_outer("standings")
    )
    examples = materialize(examples.filter("past_orders > 0"))

    count_columns = (
        "past_orders",
        "past_responses",
        "self_serve_orders",
        "idle_months",
    )
    features = {
        **{name: quantized_log1p(F.col(name)) for name in count_columns},
        **audience_features(),
    }
    model = fit_logistic(
        examples.filter("is_rehearsal"), features, F.col("responded"), ridge=0.02
    )
    score = model.probability(features).alias("score")
    return examples.filter("NOT is_rehearsal").select(
        "customer_id", "past_orders", "responded", score
    )


def cluster_customers(
    facts: DataFrame, num_clusters: int = len(DECLARED_AUDIENCES), seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on order frequency, spend and order mix.

    The features are log order count, log wine revenue in dollars, and the shares of case, web
    and club orders, each standardised across all customers.
    """
    share_conditions = {
        "case_share": "is_case",
        "web_share": "channel = 'Web'",
        "club_share": "channel = 'Club'",
    }
    customers = facts.filter("customer_id != ''").groupBy("customer_id")
    customers = customers.agg(
        F.count("*").alias("order_count"),
        *sum_columns("wine_revenue_cents"),
        *(
            F.expr(f"count_if({condition}) / count(*) AS {name}")
            for name, condition in share_conditions.items()
        ),
    )
    customers = materialize(customers)
    revenue_dollars = F.greatest(F.col("wine_revenue_cents") / 100, F.lit(0.0))
    features = [
        F.log1p("order_count"),
        F.log1p(revenue_dollars),
        *map(F.col, share_conditions),
    ]
    feature_stats = customers.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in features)
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("cluster_id", F.lit(0))
    feature_vectors = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster_id"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")
