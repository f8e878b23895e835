"""Every job that has reference SQL returns exactly what the SQL states, on
the sf0.01 tables."""

import pytest

from lotwise.plans import changes, dashboard, quality, reports
from lotwise.plans.sql import all_reference_sql
from lotwise.streaming import jobs as streaming

from .oracle import compare

JOBS = {
    "available_inventory_by_body_type": reports.available_inventory_by_body_type,
    "monthly_sales_by_body_type": reports.monthly_sales_by_body_type,
    "high_performing_stores": reports.high_performing_stores,
    "available_vehicles": reports.available_vehicles,
    "available_vehicles_in_zip": reports.available_vehicles_in_zip,
    "search_vehicles": reports.search_vehicles,
    "admin_vehicle_list": reports.admin_vehicle_list,
    "recent_transactions": reports.recent_transactions,
    "recent_transactions_by_store": reports.recent_transactions_by_store,
    "store_zips": reports.store_zips,
    "store_list": reports.store_list,
    "store_profile": reports.store_profile,
    "vehicle_availability": reports.vehicle_availability,
    "standardize_vehicle_enums": reports.standardize_vehicle_enums,
    "store_month_sales_counts": reports.store_month_sales_counts,
    "monthly_sales_all_months": reports.monthly_sales_all_months,
    **{name: getattr(reports, name) for name in (
        "store_month_sales_revenue", "stale_inventory", "late_sales_report", "buyer_purchase_history",
        "feature_popularity", "store_stock_movements", "model_turnover",
        "time_to_sell_curves", "saved_search_alerts", "similar_available_cars",
    )},
    "store_inventory_balance": reports.store_inventory_balance,
    "vehicle_listing_export": reports.vehicle_listing_export,
    "transaction_export": reports.transaction_export,
    "store_performance_export": reports.store_performance_export,
    "search_listing_export": reports.search_listing_export,
    "search_match_counts": reports.search_match_counts,
    "load_tables": quality.load_tables_report,
    "load_request_batches": quality.load_request_batches,
    "check_required": quality.check_required,
    "check_types": quality.check_types,
    "check_enums": quality.check_enums,
    "check_ranges": quality.check_ranges,
    "check_password_policy": quality.check_password_policy,
    "check_unique_keys": quality.check_unique_keys,
    "check_foreign_keys": quality.check_foreign_keys,
    "data_quality_audit": quality.data_quality_audit,
    "quarantine_invalid_rows": quality.quarantine_invalid_rows,
    "screen_account_requests": quality.screen_account_requests,
    "screen_vehicle_submissions": quality.screen_vehicle_submissions,
    "check_manager_store_links": quality.check_manager_store_links,
    "match_accounts": changes.match_accounts,
    "ingest_purchases": changes.ingest_purchases,
    "login_bursts": streaming.login_bursts,
    "register_buyers": changes.register_buyers,
    "add_vehicles": changes.add_vehicles,
    "attach_features": changes.attach_features,
    "assign_user_stores": changes.assign_user_stores,
    "delete_unsold_vehicles": changes.delete_unsold_vehicles,
    "register_views": dashboard.register_views,
    "refresh_dashboard": dashboard.refresh_dashboard,
}

SQL = all_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    sql = SQL[name]
    ordered = sql.rstrip().splitlines()[-1].lstrip().upper().startswith(("ORDER BY", "LIMIT")) or (
        "\nORDER BY" in sql and "LIMIT" not in sql
    )
    problem = compare(JOBS[name](spark, sf001), sf001, sql, ordered=ordered)
    assert problem is None, problem
