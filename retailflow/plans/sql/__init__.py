"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``.sql`` file computes one table from the raw feed tables, which are
visible as views under their own names. Files may use the result of other
files by name; ``compose`` inlines those as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Chains of reference tables that queries build on, in build order.
GOLD_ITEMS = ["silver_order_items_first", "gold_fact_order_items"]
RETURNS = ["silver_order_returns", "gold_fact_order_returns"]
SHIPMENTS = ["silver_order_shipments", "gold_fact_order_shipments"]
PRODUCTS = ["silver_brands_rows", "silver_categories_rows", "silver_products_rows",
            "gold_dim_products_rows"]
CUSTOMERS = ["region_rows", "gold_dim_customers_rows"]
DATES = ["gold_dim_date_rows"]
# The order-line chain over the files landed before the refresh, then the refreshed summary.
EARLY = ["silver_order_items_early", "gold_fact_order_items_early"]
REFRESH = GOLD_ITEMS + EARLY + ["refreshed_summary"]

# Reference tables derived from another by renaming it and filtering its raw input.
VARIANTS = {
    "silver_order_items_early": ("silver_order_items_first", "FROM order_items",
                                 "FROM order_items WHERE file_time < TIMESTAMP '2025-12-15 00:00:00'"),
    "gold_fact_order_items_early": ("gold_fact_order_items", "FROM silver_order_items_first",
                                    "FROM silver_order_items_early"),
    "silver_batch_0": ("silver_order_items_last", "FROM order_items",
                       "FROM order_items WHERE file_time < TIMESTAMP '2025-10-01 00:00:00'"),
    "silver_batch_1": ("silver_order_items_last", "FROM order_items",
                       "FROM order_items WHERE file_time >= TIMESTAMP '2025-10-01 00:00:00'"),
}

# Registered query -> (reference file, tables it builds on).
EXPECTED_RESULTS = {
    "gold_fact_order_items": ("gold_fact_order_items", GOLD_ITEMS[:1]),
    "gold_fact_order_returns": ("gold_fact_order_returns", RETURNS[:1]),
    "gold_fact_order_shipments": ("gold_fact_order_shipments", SHIPMENTS[:1]),
    "daily_orders_summary": ("daily_orders_summary", GOLD_ITEMS),
    "total_sales_by_currency": ("total_sales_by_currency", GOLD_ITEMS),
    "units_sold": ("units_sold", GOLD_ITEMS),
    "channel_split": ("channel_split", GOLD_ITEMS),
    "repeat_customer_rate": ("repeat_customer_rate", GOLD_ITEMS),
    "average_order_value_by_channel": ("average_order_value_by_channel", GOLD_ITEMS),
    "basket_size_distribution": ("basket_size_distribution", GOLD_ITEMS),
    "coupon_effect": ("coupon_effect", GOLD_ITEMS),
    "customer_lifetime_value": ("customer_lifetime_value", GOLD_ITEMS),
    "cumulative_sales": ("cumulative_sales", GOLD_ITEMS),
    "weekend_sales_share": ("weekend_sales_share", GOLD_ITEMS),
    "high_water_mark": ("high_water_mark", GOLD_ITEMS),
    "hourly_order_profile": ("hourly_order_profile", GOLD_ITEMS),
    "week_over_week_growth": ("week_over_week_growth", GOLD_ITEMS),
    "sales_moving_average_7d": ("sales_moving_average_7d", GOLD_ITEMS),
    "cohort_retention": ("cohort_retention", GOLD_ITEMS),
    "new_vs_returning_customers": ("new_vs_returning_customers", GOLD_ITEMS),
    "rfm_scores": ("rfm_scores", GOLD_ITEMS),
    "product_pairs_bought_together": ("product_pairs_bought_together", GOLD_ITEMS),
    "product_price_history": ("product_price_history", GOLD_ITEMS[:1]),
    "unshipped_orders": ("unshipped_orders", GOLD_ITEMS + SHIPMENTS),
    "late_return_share_by_month": ("late_return_share_by_month", RETURNS),
    "return_reasons_breakdown": ("return_reasons_breakdown", RETURNS),
    "days_to_return_distribution": ("days_to_return_distribution", RETURNS),
    "multi_shipment_orders": ("multi_shipment_orders", SHIPMENTS),
    "return_rate_by_carrier": ("return_rate_by_carrier", SHIPMENTS + RETURNS),
    "orphan_returns": ("orphan_returns", GOLD_ITEMS + RETURNS),
    "top_brands": ("top_brands", GOLD_ITEMS + PRODUCTS),
    "monthly_sales_by_category": ("monthly_sales_by_category", GOLD_ITEMS + PRODUCTS),
    "top_products_per_category": ("top_products_per_category", GOLD_ITEMS + PRODUCTS),
    "return_rate_by_brand": ("return_rate_by_brand", GOLD_ITEMS + RETURNS + PRODUCTS),
    "brand_category_mismatch": ("brand_category_mismatch", PRODUCTS[:3]),
    "customers_by_region": ("customers_by_region", CUSTOMERS),
    "total_customers": ("total_customers", CUSTOMERS),
    "unmapped_customer_places": ("unmapped_customer_places", CUSTOMERS),
    "sales_by_region_and_channel": ("sales_by_region_and_channel", GOLD_ITEMS + CUSTOMERS),
    "returns_with_customers": ("returns_with_customers", GOLD_ITEMS + RETURNS + CUSTOMERS),
    "carrier_mix_by_region": ("carrier_mix_by_region", GOLD_ITEMS + SHIPMENTS + CUSTOMERS),
    "orphan_order_lines": ("orphan_order_lines", GOLD_ITEMS + PRODUCTS + CUSTOMERS),
    "sales_star": ("sales_star", GOLD_ITEMS + PRODUCTS + CUSTOMERS + DATES),
    "table_shape_report": ("table_shape_report", []),
    "ingest_audit": ("ingest_audit", []),
    "late_arrivals_report": ("late_arrivals_report", []),
    "duplicate_keys_report": ("duplicate_keys_report", []),
    "quality_violations": ("quality_violations", []),
    "value_range_report": ("value_range_report", []),
    "null_counts_report": ("null_counts_report", []),
    "distinct_values_report": ("distinct_values_report", []),
    "schema_drift_report": ("schema_drift_report", []),
    "quality_scorecard_by_file": ("quality_scorecard_by_file", GOLD_ITEMS[:1]),
    "refresh_daily_summary": ("refresh_daily_summary", REFRESH),
    "stale_summary_groups": ("stale_summary_groups", REFRESH),
    "order_items_change_feed": ("order_items_change_feed", ["silver_batch_0", "silver_batch_1"]),
    "infer_feed_schema": ("infer_feed_schema", []),
    "stream_daily_sales": ("daily_orders_summary", GOLD_ITEMS),
    "stream_first_orders": ("stream_first_orders", []),
    "stream_hourly_units_watermarked": ("stream_hourly_units_watermarked", []),
}


def sql_text(name: str) -> str:
    if name in VARIANTS:
        base, old, new = VARIANTS[name]
        return sql_text(base).replace(old, new)
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def compose(name: str, builds_on: list[str]) -> str:
    """One self-contained statement: dependencies as CTEs, then the query."""
    body = sql_text(name)
    if not builds_on:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{sql_text(dep)}\n)" for dep in builds_on)
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if rest.upper().startswith("WITH "):
        # The query has its own common table expressions: extend that list.
        return "\n".join(comments + [f"WITH {ctes},\n{rest[5:]}"])
    return f"WITH {ctes}\n{body}"


def expected_result_sql() -> dict[str, str]:
    return {query: compose(name, deps) for query, (name, deps) in EXPECTED_RESULTS.items()}
