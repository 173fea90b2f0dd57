"""User journey reports: page flows, purchase attribution and conversion funnels.

Only events with a user ID and a timestamp are part of a journey.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    try_parse_url,
    when,
)

from tallywake.functions.event_types import is_event_type
from tallywake.functions.strict_json import may_have_key, with_json_object
from tallywake.operators.asof import asof_join
from tallywake.operators.dedupe import deduplicate_events
from tallywake.operators.running import (
    with_sliced_running_aggregates,
    compute_slice_boundaries,
)
from tallywake.operators.sessions import SESSION_GAP, drop_missing_user_or_time
from tallywake.operators.slices import SliceBoundaries
from tallywake.sources.files import materialize
from tallywake.sources.tables import ACTIVITY_LOG

ATTRIBUTION_PERIOD = timedelta(days=7)
FUNNEL_STEPS = ("view", "click", "purchase")
FUNNEL_PERIOD = timedelta(days=1)

_FUNNEL_KEY_AND_ORDER = ["user_id", "app_id"], ["ts", "step"]


def activity_page_flows(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count views and distinct users for each page-to-page transition.

    A view is a landing, with a null ``from_path``, if the user has no previous view within ``gap``.
    Any other null path is a view of an unknown page, which still counts as a step in the user's
    journey. Views with the same timestamp are ordered by ``event_id``.
    """
    raw_events = ACTIVITY_LOG.read(spark, data_dir)
    raw_views = drop_missing_user_or_time(raw_events.filter(is_event_type("view")))
    key_and_order = ["user_id"], ["ts", "event_id"]
    boundaries = compute_slice_boundaries(
        raw_views, *key_and_order, n_rows=raw_events.count()
    )

    views = deduplicate_events(
        _with_page_field(raw_views, "path"), "user_id", "ts", "path"
    )
    views = views.withColumn("previous", struct("ts", "event_id", "path"))
    transitions = with_sliced_running_aggregates(
        views, *key_and_order, {"previous": F.max}, boundaries, inclusive=False
    )
    is_same_session = coalesce(_is_within_period(gap, since="previous.ts"), lit(False))
    return transitions.groupBy(
        (~is_same_session).alias("is_landing"),
        when(is_same_session, col("previous.path")).alias("from_path"),
        col("path").alias("to_path"),
    ).agg(count("*").alias("n_views"), count_distinct("user_id").alias("n_users"))


def purchase_attribution(
    spark: SparkSession, data_dir: str, period: timedelta = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Aggregate purchases, buyers and revenue by referring site, using last-touch attribution.

    A referral is an event whose ``page.ref`` is a URL with a host, at the time of the purchase or
    up to ``period`` before it; ``site`` is the lowercased host. Unattributed purchases are grouped
    under a null site, so each purchase counts once. A negative amount is a refund, not a purchase.
    Refunds do not reference the original purchase, so they are attributed the same way as
    purchases and reported in separate columns.
    """
    raw_events = ACTIVITY_LOG.read(spark, data_dir)
    raw_purchases = raw_events.filter(is_event_type("purchase"))
    referral_candidates = drop_missing_user_or_time(raw_events).filter(
        may_have_key(col("props"), "ref")
    )
    # Parse only the origin, so an invalid character later in the URL cannot null out the host.
    origin = regexp_extract("ref", "^[^/?#]*//[^/?#]*", 0)
    referrals = _with_page_field(referral_candidates, "ref").select(
        "user_id",
        col("ts").alias("referred_at"),
        col("event_id").alias("referral_id"),
        lower(try_parse_url(origin, lit("HOST"))).alias("host"),
    )
    # The join scans both sides more than once; materialize these columns to avoid reparsing JSON.
    referrals = materialize(referrals.filter(col("host").isNotNull()), "referrals")
    payments = asof_join(
        deduplicate_events(raw_purchases, "user_id", "ts", "amount_cents"),
        referrals,
        key=["user_id"],
        time="ts",
        valid_from="referred_at",
        tie_break="referral_id",
        n_rows=raw_purchases.count() + referrals.count(),
    )
    site = when(_is_within_period(period, since="referred_at"), col("host"))
    cents = col("amount_cents")
    is_refund = coalesce(cents < 0, lit(False))
    return payments.groupBy(site.alias("site")).agg(
        count_if(~is_refund).alias("n_purchases"),
        count_distinct(when(~is_refund, col("user_id"))).alias("n_buyers"),
        F.sum(greatest(cents, lit(0))).alias("sum_cents"),
        count_if(is_refund).alias("n_refunds"),
        F.sum(least(cents, lit(0))).alias("refund_cents"),
    )


def activity_funnel(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str] = FUNNEL_STEPS,
    period: timedelta = FUNNEL_PERIOD,
) -> DataFrame:
    """Count the users who reached each step of a funnel of event types, per app.

    A user reaches a step by completing all steps up to it in one app, in order or at the same
    timestamp, within ``period`` of the first. Other events may occur in between, and the user's
    furthest attempt counts. Events without an app are excluded.
    """
    if not steps or len({event_type.lower() for event_type in steps}) < len(steps):
        raise ValueError("a funnel needs steps of different event types")
    numbered_steps = dict(enumerate(steps, start=1))
    step = coalesce(
        *(
            when(is_event_type(event_type), number)
            for number, event_type in numbered_steps.items()
        )
    )
    raw_events = ACTIVITY_LOG.read(spark, data_dir)
    events = (
        raw_events.select("app_id", "user_id", "ts", step.alias("step"))
        .dropna()
        .distinct()
    )
    if boundaries := compute_slice_boundaries(
        events, *_FUNNEL_KEY_AND_ORDER, n_rows=raw_events.count()
    ):
        non_skewed = _compute_funnel_progress(
            events.filter(~boundaries.is_cut_key), len(steps), period
        )
        skewed = _compute_funnel_progress(
            events.filter(boundaries.is_cut_key), len(steps), period, boundaries
        )
        progress = non_skewed.unionByName(skewed)
    else:
        progress = _compute_funnel_progress(events, len(steps), period)
    furthest_steps = progress.groupBy("app_id", "user_id").agg(
        F.max("step").alias("furthest")
    )

    def build_step_metrics(number: int, event_type: str) -> Column:
        n_users = count_if(col("furthest") >= number)
        return struct(
            lit(number).alias("step"),
            lit(event_type).alias("event_kind"),
            n_users.alias("n_users"),
            (n_users / count("*")).alias("share_of_entrants"),
        )

    step_metrics = array(
        *(
            build_step_metrics(number, event_type)
            for number, event_type in numbered_steps.items()
        )
    )
    return furthest_steps.groupBy("app_id").agg(inline(step_metrics))


def _compute_funnel_progress(
    events: DataFrame,
    n_steps: int,
    period: timedelta,
    boundaries: SliceBoundaries | None = None,
) -> DataFrame:
    """Return events that start or continue a funnel attempt, with the latest ``entered_at``.

    All steps share one shuffle. Skewed users that are split into slices are scanned twice per
    step, so their rows are materialized between steps.
    """
    entered_at = col("entered_at")
    df = events.withColumn("entered_at", when(col("step") == 1, col("ts")))
    for step in range(2, n_steps + 1):
        df = df.withColumn("offered", when(col("step") == step - 1, entered_at))
        df = materialize(df, "funnel-step") if boundaries else df
        df = with_sliced_running_aggregates(
            df, *_FUNNEL_KEY_AND_ORDER, {"offered": F.max}, boundaries
        )
        reaches_step = (col("step") == step) & _is_within_period(
            period, since="offered"
        )
        entry_time = when(reaches_step, col("offered")).otherwise(entered_at)
        df = df.withColumn("entered_at", entry_time)
    return df.filter(entered_at.isNotNull())


def _with_page_field(events: DataFrame, field: str) -> DataFrame:
    """Add the string at ``page.<field>`` in ``props`` as a column; null if missing or empty."""
    parsed = with_json_object(
        events, "json", col("props"), f"page struct<{field}: string>"
    )
    return parsed.withColumn(field, nullif(col("json.page")[field], lit("")))


def _is_within_period(period: timedelta, since: str) -> Column:
    return col("ts") - col(since) <= lit(period)
