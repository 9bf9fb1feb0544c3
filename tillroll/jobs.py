"""Registry of all jobs that run on a folder of input tables, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans.baskets import associations, categories, completion
from tillroll.plans.estimates import sampling, sketches
from tillroll.plans.feed import (
    export,
    health,
    inspection,
    layouts,
    loading,
    manifest,
    quarantine,
)
from tillroll.plans.models import (
    demand,
    peers,
    price_response,
    revenue_forecast,
    segments,
    unusual_orders,
)
from tillroll.plans.quality import lines, order_keys, product_names
from tillroll.plans.reports import bulk, calls, job, serving
from tillroll.plans.sales import availability, pricing, rankings, revenue, trade
from tillroll.plans.warehouse import (
    corrections,
    deduplication,
    file_store,
    monthly_totals,
    orders,
    sales_table,
)
from tillroll.streaming import alerts, distinct, ingest, redelivery, reports

JOBS: dict[str, Callable[..., DataFrame]] = {
    job_fn.__name__: job_fn
    for job_fn in (
        job.top_products_job,
        job.top_products_in_month_job,
        job.product_revenue_in_year_job,
        job.shop_revenue_in_month_job,
        job.reports_by_header_job,
        calls.report_call_validation,
        bulk.report_calls_in_bulk,
        serving.publish_result_tables,
        serving.result_json_records,
        loading.load_shop_files,
        manifest.feed_manifest,
        manifest.feed_rejected_names,
        health.feed_coverage,
        health.feed_outages,
        health.feed_lateness,
        health.unloaded_files,
        layouts.infer_column_types,
        layouts.load_by_header_names,
        inspection.file_load_audit,
        inspection.duplicate_files,
        quarantine.quarantine_bad_lines,
        export.export_shop_hour_files,
        sales_table.partitioned_sales_table,
        file_store.landing_folder_upsert,
        corrections.merge_resent_files,
        corrections.resent_file_changes,
        monthly_totals.incremental_monthly_totals,
        deduplication.deduplicate_lines,
        deduplication.copied_revenue_by_shop,
        orders.order_totals,
        lines.line_quality_by_shop,
        lines.menu_price_compliance,
        lines.missing_revenue_estimate,
        lines.month_close_restatement,
        order_keys.order_key_audit,
        order_keys.order_sequence_gaps,
        product_names.product_name_variants,
        product_names.product_name_history,
        product_names.product_identity_groups,
        product_names.top_product_groups,
        rankings.top_products_every_month,
        rankings.top_products_per_shop,
        rankings.product_abc_classes,
        revenue.revenue_rollup,
        revenue.shop_revenue_growth,
        revenue.shop_daily_revenue,
        revenue.unusual_shop_days,
        trade.basket_statistics,
        trade.hourly_demand_profile,
        pricing.discount_cost,
        pricing.price_volume_bridge,
        pricing.shop_price_index,
        availability.unsold_menu_products,
        availability.product_sales_droughts,
        associations.products_bought_together,
        associations.frequent_product_sets,
        associations.product_copurchase_rank,
        completion.basket_completion_model,
        categories.product_categories_from_baskets,
        categories.category_revenue,
        sketches.approx_orders_per_product,
        sketches.approx_order_value_quantiles,
        sketches.approx_frequent_baskets,
        sampling.sampled_revenue_estimate,
        peers.approx_similar_shops,
        peers.assortment_recommendations,
        demand.smoothed_product_demand,
        demand.shop_product_demand_forecast,
        revenue_forecast.shop_revenue_forecast,
        price_response.price_response_model,
        segments.shop_segments,
        unusual_orders.unusual_order_scores,
        ingest.feed_ingest_once,
        ingest.feed_ingest_periodic_restart,
        ingest.compact_ingested_sales,
        reports.live_top_products,
        reports.live_top_products_in_month,
        reports.live_product_revenue,
        reports.live_shop_revenue,
        reports.live_result_tables,
        redelivery.feed_to_result_tables,
        redelivery.live_corrected_shop_revenue,
        distinct.live_hourly_shop_sales,
        distinct.live_deduplicated_units,
        alerts.live_silent_shops,
        alerts.live_price_alerts,
    )
}
