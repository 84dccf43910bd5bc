"""Every runnable query of the library by name, for the command-line runner."""

from __future__ import annotations

from clickrank.plans import audits, landed, raw_reports, sales, store_log
from clickrank.streaming import reports, windows

QUERIES = {
    "category_top10": raw_reports.category_top10,
    "area_ranking_as_written_cells": raw_reports.area_ranking_as_written_cells,
    "category_top10_history": audits.category_top10_history,
    "area_name_resolution": audits.area_name_resolution,
    "product_catalog": audits.product_catalog,
    "clean_event_table": audits.clean_event_table,
    "area_views_bulk_load": audits.area_views_bulk_load,
    "category_sales_credit": sales.category_sales_credit,
    "promotion_effect": sales.promotion_effect,
    "published_rank_effect": sales.published_rank_effect,
    "category_ranking_dirt_effect": audits.category_ranking_dirt_effect,
    "store_cell_history": store_log.store_cell_history,
    "store_table_versions": store_log.store_table_versions,
    "published_ranking_changes": store_log.published_ranking_changes,
    "category_ranking_as_written": raw_reports.category_ranking_as_written,
    "area_top3": raw_reports.area_top3,
    "area_ranking_as_written": raw_reports.area_ranking_as_written,
    "category_ranking_cells": raw_reports.category_ranking_cells,
    "area_ranking_cells": raw_reports.area_ranking_cells,
    "load_event_lines": raw_reports.load_event_lines_table,
    "quarantine_event_lines": raw_reports.quarantine_event_lines,
    "quarantine_reason_summary": raw_reports.quarantine_reason_summary,
    "text_lines_roundtrip": raw_reports.text_lines_roundtrip,
    "incremental_category_funnel": raw_reports.incremental_category_funnel,
    "landed_category_top10": landed.landed_category_top10,
    "landed_area_top3": landed.landed_area_top3,
    "category_event_counts": landed.category_event_counts,
    "area_product_view_counts": landed.area_product_view_counts,
    "category_funnel_ranked": landed.category_funnel_ranked,
    "funnel_left_join": landed.funnel_left_join,
    "area_product_lists": landed.area_product_lists,
    "area_ties_top3": landed.area_ties_top3,
    "area_name_cleaning": landed.area_name_cleaning,
    "row_key_collisions": landed.row_key_collisions,
    "dedup_behavior_log": landed.dedup_behavior_log,
    "daily_category_top10": landed.daily_category_top10,
    "category_conversion_rates": landed.category_conversion_rates,
    "combined_sources_funnel": landed.combined_sources_funnel,
    "brand_views_top10": landed.brand_views_top10,
    "category_purchases_top3": landed.category_purchases_top3,
    "category_view_share": landed.category_view_share,
    "top_category_buyers": landed.top_category_buyers,
    "category_code_rollup": landed.category_code_rollup,
    "category_hierarchy_closure": landed.category_hierarchy_closure,
    "area_event_cube": landed.area_event_cube,
    "daily_category_revenue": landed.daily_category_revenue,
    "hourly_category_views": landed.hourly_category_views,
    "daily_cumulative_category_views": landed.daily_cumulative_category_views,
    "category_views_7day_average": landed.category_views_7day_average,
    "daily_new_returning_users": landed.daily_new_returning_users,
    "weekly_retention_cohorts": landed.weekly_retention_cohorts,
    "late_arrival_report": landed.late_arrival_report,
    "user_funnel_summary": landed.user_funnel_summary,
    "session_funnel_stage": landed.session_funnel_stage,
    "cart_abandoned_sessions": landed.cart_abandoned_sessions,
    "carted_never_purchased": landed.carted_never_purchased,
    "repeat_buyers": landed.repeat_buyers,
    "view_only_heavy_users": landed.view_only_heavy_users,
    "session_summary": landed.session_summary,
    "product_price_profile": landed.product_price_profile,
    "view_to_purchase_latency": landed.view_to_purchase_latency,
    "gap_sessions": landed.gap_sessions,
    "event_type_transitions": landed.event_type_transitions,
    "bought_together_pairs": landed.bought_together_pairs,
    "area_daily_top3": landed.area_daily_top3,
    "stratified_event_sample": landed.stratified_event_sample,
    "cell_upsert_latest": store_log.cell_upsert_latest,
    "store_merge_puts": store_log.store_merge_puts,
    "read_back_top10": store_log.read_back_top10,
    "cell_bytes_hex": store_log.cell_bytes_hex,
    "category_cells_publish_diff": store_log.category_cells_publish_diff,
    "external_store_export": store_log.external_store_export,
    "stream_category_funnel": reports.stream_category_funnel,
    "stream_area_top3": reports.stream_area_top3,
    "stream_windowed_category_views": windows.stream_windowed_category_views,
    "stream_hourly_revenue": windows.stream_hourly_revenue,
    "stream_user_session_windows": windows.stream_user_session_windows,
}
