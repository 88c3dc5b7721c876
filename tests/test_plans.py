"""Plans stay on the JVM: no job evaluates Python per row, and reports read only what they need."""

from __future__ import annotations

import pytest

from tillroll import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

QUERY_JOBS = [
    "type_tolerant_feed", "clean_stream_feed", "build_dim_supplier", "build_dim_customer",
    "build_dim_seller", "build_dim_product", "build_dim_store", "build_dim_date",
    "build_fact_sales", "publish_feed_messages", "check_unique_keys", "check_foreign_keys",
    "check_domains_feed", "profile_feed", "table_row_counts", "top10_items_report", "revenue_by_item_group",
    "item_quality_analysis", "top10_rated_items", "most_reviewed_items",
    "top5_products_by_revenue", "rating_extremes", "rating_sales_correlation",
    "top10_buyers_report", "avg_check_per_buyer", "buyers_by_country_report",
    "monthly_sales_analysis", "monthly_sales_counts", "yearly_sales_analysis",
    "revenue_period_comparison", "top5_outlets_report", "avg_check_per_outlet",
    "outlets_by_city_report", "top5_vendors_report", "avg_price_per_vendor",
    "vendors_by_country_report", "stream_decode_messages", "stream_admit_records",
    "stream_status_lines", "stream_counters", "stream_dim_supplier", "stream_dim_product",
    "stream_fact_sales", "late_sales_by_day", "feed_redeliveries",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_report_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(jobs.top10_items_report(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    assert "ReadSchema: struct<product_id:bigint,sale_quantity:int,sale_total_price:decimal(12,2)>" in plan
    assert "partial_sum" in plan
