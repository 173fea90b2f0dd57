"""Registry of the jobs, streams, readers and tables available to the CLI."""

from tallywake.ingest import erasure, profiles, sales_facts, uploads
from tallywake.plans.activity import (
    baskets,
    delivery,
    errors,
    journeys,
    properties,
    sessions,
    traffic,
    users,
)
from tallywake.plans.sales import orders, revenue
from tallywake.streaming import closed_days, live_sessions, sliding_windows

# Each job takes a session and the input data directory, and returns a DataFrame.
JOBS = {
    job.__name__: job
    for job in (
        revenue.pricing_summary,
        revenue.revenue_by_nation_year,
        revenue.order_value_rollup,
        revenue.order_value_cube,
        orders.orders_with_returns,
        orders.orders_without_lines,
        orders.top_orders_per_customer,
        orders.customer_running_totals,
        traffic.activity_hourly_windows,
        traffic.activity_sliding_users,
        traffic.activity_by_segment,
        sessions.activity_sessions,
        journeys.activity_page_flows,
        journeys.activity_funnel,
        journeys.purchase_attribution,
        users.activity_retention,
        users.profile_history,
        errors.activity_error_spikes,
        delivery.activity_lateness,
        delivery.activity_feed_quality,
        properties.event_props_summary,
        properties.activity_props_extract,
        properties.activity_cart_totals,
        baskets.products_bought_together,
        uploads.upload_ingest,
        profiles.profile_merge,
        erasure.activity_user_erasure,
        sales_facts.sales_fact_load,
        closed_days.stream_closed_days,
        sliding_windows.stream_sliding_windows,
        live_sessions.stream_sessions,
    )
}

# Each function takes a session, an input path and an output directory, and returns a running query.
STREAMS = {
    "closed-days": closed_days.start_closed_days,
    "sliding-windows": sliding_windows.start_sliding_windows,
    "sessions": live_sessions.start_sessions,
}

# Each reader takes a session and the output directory of a batch load or stream.
READERS = {
    "uploaded-events": uploads.read_events,
    "quarantine": uploads.read_quarantine,
    "line-outcomes": uploads.read_line_outcomes,
    "profiles": profiles.read_profiles,
    "erasable-events": erasure.read_erasable_events,
    "sales": sales_facts.read_sales,
    "sales-quarantine": sales_facts.read_sales_quarantine,
    "closed-days": closed_days.read_closed_days,
    "sliding-windows": sliding_windows.read_windows,
    "untimely-events": sliding_windows.read_untimely_events,
    "sessions": live_sessions.read_sessions,
}

STORED_TABLES = [
    table
    for module in (
        uploads,
        profiles,
        erasure,
        sales_facts,
        sliding_windows,
        live_sessions,
    )
    for table in module.TABLES
]
