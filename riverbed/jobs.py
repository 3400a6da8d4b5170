"""Catalogue of the batch jobs that need nothing but a data folder, and the
reference SQL shipped beside them.

Run one from the command line::

    python -m riverbed <job> <data_dir> [--show N] [--out DIR]
"""

from __future__ import annotations

from importlib import resources

from riverbed.plans import (changelog, clicks, discounts, feeds, ingest, lookups, logins, order_tables,
                            orders, polls, sensors, shipments, status_history, text, trades)

JOBS = {
    # orders
    "large_orders": orders.large_orders,
    "order_tax_report": orders.order_tax_report,
    "customer_order_stats_sql": orders.customer_order_stats_sql,
    "registered_function_report": orders.registered_function_report,
    "order_dedup": orders.order_dedup,
    "arrival_sequence_times": orders.arrival_sequence_times,
    "keyed_order_rollup": orders.keyed_order_rollup,
    "order_totals_with_metrics": orders.order_totals_with_metrics,
    "customer_count_window_totals": orders.customer_count_window_totals,
    "customer_every_n_totals": orders.customer_every_n_totals,
    "customer_expiring_totals": orders.customer_expiring_totals,
    "order_count_or_time_batches": orders.order_count_or_time_batches,
    "order_time_audit": orders.order_time_audit,
    "processing_time_customer_totals": orders.processing_time_customer_totals,
    "customer_total_changelog": changelog.customer_total_changelog,
    "apply_customer_changelog": changelog.apply_customer_changelog,
    # discounts and lookups
    "current_discount_rules": discounts.current_discount_rules,
    "order_discount_enrichment": discounts.order_discount_enrichment,
    "customer_discounted_totals": discounts.customer_discounted_totals,
    "product_catalog_export": lookups.product_catalog_export,
    "order_product_price_lookup": lookups.order_product_price_lookup,
    # sensors
    "sensor_window_report": sensors.sensor_window_report,
    "sensor_late_data_job": sensors.sensor_late_data_job,
    "sensor_watermark_trace": sensors.sensor_watermark_trace,
    "sensor_windows_allowed_lateness": sensors.sensor_windows_allowed_lateness,
    "sensor_running_stats": sensors.sensor_running_stats,
    "sensor_jump_alerts": sensors.sensor_jump_alerts,
    "sensor_silence_alerts": sensors.sensor_silence_alerts,
    "sensor_outlier_cleaning": sensors.sensor_outlier_cleaning,
    "approx_temperature_quantiles": sensors.approx_temperature_quantiles,
    # clicks
    "click_state_profiles": clicks.click_state_profiles,
    "page_event_rate": clicks.page_event_rate,
    "user_click_sessions": clicks.user_click_sessions,
    "approx_distinct_users_per_window": clicks.approx_distinct_users_per_window,
    "approx_top_pages": clicks.approx_top_pages,
    "click_login_state_as_of": clicks.click_login_state_as_of,
    "page_parameter_report": clicks.page_parameter_report,
    "page_flow_report": clicks.page_flow_report,
    # trades
    "trade_change_alerts": trades.trade_change_alerts,
    "trade_ohlc_bars": trades.trade_ohlc_bars,
    "trade_vwap_windows": trades.trade_vwap_windows,
    # logins
    "repeated_login_matches": logins.repeated_login_matches,
    "login_session_durations": logins.login_session_durations,
    "rapid_relogin_matches": logins.rapid_relogin_matches,
    "login_reset_followed_by": logins.login_reset_followed_by,
    # shipments
    "order_shipment_interval_join": shipments.order_shipment_interval_join,
    "order_shipment_window_join": shipments.order_shipment_window_join,
    "order_fulfillment_latency": shipments.order_fulfillment_latency,
    "shipment_orphans": shipments.shipment_orphans,
    "order_status_upsert": shipments.order_status_upsert,
    "overdue_shipment_alerts": shipments.overdue_shipment_alerts,
    "order_status_history": status_history.order_status_history,
    "daily_order_status_report": status_history.daily_order_status_report,
    # tables for reporting
    "order_fact_table": order_tables.order_fact_table,
    "unified_order_table": order_tables.unified_order_table,
    "revenue_report": order_tables.revenue_report,
    # feeds as one reader took them
    "live_order_discounts": polls.live_order_discounts,
    "multi_feed_watermark": polls.multi_feed_watermark,
    "feed_read_audit": polls.feed_read_audit,
    # validation
    "feed_lateness_profile": feeds.feed_lateness_profile,
    # text and ingest
    "line_tokens": text.line_tokens,
    "word_counts": text.word_counts,
    "sentence_word_extract": text.sentence_word_extract,
    "file_line_relay": text.file_line_relay,
    "csv_order_scan": ingest.csv_order_scan,
    "csv_orders_to_json": ingest.csv_orders_to_json,
    "order_payload_ingest": ingest.order_payload_ingest,
    "topic_relay": ingest.topic_relay,
}


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns over the raw tables (each
    registered as a view under its table name), or None when the result
    cannot be stated in SQL (approximations, wall clock, external calls)."""
    f = resources.files("riverbed.plans").joinpath(f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None
