"""Independent DuckDB statements of what some jobs return, by job name.

Each statement reads the stored tables as views named after them.
"""

from __future__ import annotations

from lapak.operators import orders, providers, reassign

ORACLE_SQL: dict[str, str] = {
    "price_range": providers.PRICE_RANGE_SQL,
    "provider_rating": providers.PROVIDER_RATING_SQL,
    "provider_cards": providers.PROVIDER_CARDS_SQL,
    "near_origin_entry": providers.NEAR_ORIGIN_SQL,
    "provider_directory": providers.PROVIDER_DIRECTORY_SQL,
    "user_profiles": providers.USER_PROFILES_SQL,
    "order_totals": orders.ORDER_TOTALS_SQL,
    "order_status": orders.ORDER_STATUS_SQL,
    "user_order_history": orders.USER_ORDER_HISTORY_SQL,
    "job_queue": orders.JOB_QUEUE_SQL,
    "status_vs_latest_event_audit": orders.STATUS_VS_LATEST_EVENT_SQL,
    "category_demand_report": orders.CATEGORY_DEMAND_SQL,
    "top_providers_by_revenue": orders.TOP_PROVIDERS_SQL,
    "stale_open_orders": orders.STALE_OPEN_ORDERS_SQL,
    "order_complete_dates": orders.ORDER_COMPLETE_DATES_SQL,
    "provider_order_history": orders.PROVIDER_ORDER_HISTORY_SQL,
    "provider_activity": orders.PROVIDER_ACTIVITY_SQL,
    "provider_quick_info": orders.PROVIDER_QUICK_INFO_SQL,
    "snapshot_reference_audit": orders.SNAPSHOT_REFERENCE_AUDIT_SQL,
    "list_categories": providers.LIST_CATEGORIES_SQL,
    "duplicate_provider_registrations": providers.DUPLICATE_REGISTRATIONS_SQL,
    "rating_once_violations": providers.RATING_ONCE_VIOLATIONS_SQL,
    "order_stage_times": orders.ORDER_STAGE_TIMES_SQL,
    "undercharged_order_lines": orders.UNDERCHARGED_ORDER_LINES_SQL,
    "reassign_waiting_orders": reassign.REASSIGN_WAITING_ORDERS_SQL,
}
