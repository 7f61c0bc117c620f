"""Every job by name, for tests and the command line."""

from __future__ import annotations

from shopflow.jobs import analytics, audits, checks, core, history, loads, models, runs, streams, trends

JOBS = {
    "orders_staged": core.orders_staged,
    "order_items_staged": core.order_items_staged,
    "products_staged": core.products_staged,
    "users_staged": core.users_staged,
    "order_items_fact": core.order_items_fact,
    "products_dim": core.products_dim,
    "users_dim": core.users_dim,
    "time_between_orders_per_user": core.time_between_orders_per_user,
    "top_users_items_by_tier": core.top_users_items_by_tier,
    "orders_staged_incremental": core.orders_staged_incremental,
    "order_items_staged_incremental": core.order_items_staged_incremental,
    "products_staged_incremental": core.products_staged_incremental,
    "users_staged_incremental": core.users_staged_incremental,
    "order_items_fact_incremental": core.order_items_fact_incremental,
    "tier_summary": analytics.tier_summary,
    "category_revenue_monthly": analytics.category_revenue_monthly,
    "user_rfm": analytics.user_rfm,
    "signup_cohort_retention": analytics.signup_cohort_retention,
    "basket_product_pairs": analytics.basket_product_pairs,
    "top_products_per_tier": analytics.top_products_per_tier,
    "order_gap_stats_by_tier": analytics.order_gap_stats_by_tier,
    "load_batch_stats": audits.load_batch_stats,
    "load_watermarks": audits.load_watermarks,
    "raw_duplicate_rows": audits.raw_duplicate_rows,
    "same_stamp_key_conflicts": audits.same_stamp_key_conflicts,
    "status_transition_counts": audits.status_transition_counts,
    "duplicate_accounts_by_email": audits.duplicate_accounts_by_email,
    "orphan_keys_report": audits.orphan_keys_report,
    "late_arriving_items": audits.late_arriving_items,
    "order_total_reconciliation": audits.order_total_reconciliation,
    "checks_orders_staged": checks.checks_orders_staged,
    "checks_products_staged": checks.checks_products_staged,
    "checks_users_staged": checks.checks_users_staged,
    "checks_order_items_fact": checks.checks_order_items_fact,
    "checks_products_dim": checks.checks_products_dim,
    "checks_users_dim": checks.checks_users_dim,
    "checks_time_between_orders": checks.checks_time_between_orders,
    "checks_top_users_items": checks.checks_top_users_items,
    "check_value_by_tier": checks.check_value_by_tier,
    "quality_report": checks.quality_report,
    "csv_field_split": loads.csv_field_split,
    "load_products_files": loads.load_products_files,
    "load_users_files": loads.load_users_files,
    "load_orders_files": loads.load_orders_files,
    "load_order_items_files": loads.load_order_items_files,
    "landing_schema_validation": loads.landing_schema_validation,
    "notice_file_manifest": loads.notice_file_manifest,
    "pending_files_to_load": loads.pending_files_to_load,
    "products_as_of": history.products_as_of,
    "users_as_of": history.users_as_of,
    "product_price_changes": history.product_price_changes,
    "items_with_product_version": history.items_with_product_version,
    "users_history_replay": history.users_history_replay,
    "fact_batch_replay": history.fact_batch_replay,
    "fact_status_drift": history.fact_status_drift,
    "approx_distinct_buyers_per_product": history.approx_distinct_buyers_per_product,
    "approx_spend_quantiles_by_tier": history.approx_spend_quantiles_by_tier,
    "approx_daily_active_buyers": history.approx_daily_active_buyers,
    "order_status_stream_counts": streams.order_status_stream_counts,
    "notice_stream_router": streams.notice_stream_router,
    "hourly_item_revenue_stream": streams.hourly_item_revenue_stream,
    "users_scd2_stream": streams.users_scd2_stream,
    "fact_stream_refresh": streams.fact_stream_refresh,
    "products_feed_run": runs.products_feed_run,
    "users_feed_run": runs.users_feed_run,
    "orders_feed_run": runs.orders_feed_run,
    "order_items_feed_run": runs.order_items_feed_run,
    "warehouse_full_build": runs.warehouse_full_build,
    "churn_risk_model": models.churn_risk_model,
    "route_files": loads.route_files,
    "merge_upsert": core.merge_upsert,
    "scd2_history": core.scd2_history,
    "repeat_purchase_rate_by_tier": analytics.repeat_purchase_rate_by_tier,
    "load_latency_by_feed": audits.load_latency_by_feed,
    "product_version_churn": audits.product_version_churn,
    "load_backlog_in_rounds": runs.load_backlog_in_rounds,
    "quarantine_failed_rows": checks.quarantine_failed_rows,
    "order_milestones": trends.order_milestones,
    "tier_moves_monthly": trends.tier_moves_monthly,
    "monthly_sales_restatement": trends.monthly_sales_restatement,
    "price_period_sales": trends.price_period_sales,
    "product_margin_by_category": trends.product_margin_by_category,
    "basket_size_trend": trends.basket_size_trend,
}
