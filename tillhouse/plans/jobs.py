"""Registry of all batch jobs, keyed by name."""

from tillhouse.plans.analytics import customers, estimates, members, products, revenue
from tillhouse.plans.audit import lineage, runs
from tillhouse.plans.changes import compaction, erasure, incremental
from tillhouse.plans.changes import customers as customer_changes
from tillhouse.plans.changes import orders as order_changes
from tillhouse.plans.changes import replay as orphan_replay
from tillhouse.plans.ingest import bronze, drift, extracts, governance, landing
from tillhouse.plans.marts import gold, insights, risk, silver
from tillhouse.plans.models import (
    forecast,
    order_loss,
    recommendations,
    segments,
    sentiment,
)
from tillhouse.plans.orders import billing, membership, numbering, reviews
from tillhouse.plans.publishing import exports, reload, stock_cover
from tillhouse.plans.quality import diagnostics, validation, value_drift

_ALL_JOBS = (
    bronze.bronze_orders,
    bronze.bronze_customers,
    bronze.bronze_products,
    bronze.bronze_feedback,
    drift.schema_drift_report,
    drift.cast_failure_profile,
    extracts.source_lake_reconciliation,
    governance.governance_compliance_report,
    landing.land_source_files,
    gold.gold_revenue_summary,
    gold.gold_monthly_revenue_trend,
    gold.gold_category_performance,
    gold.gold_product_performance,
    gold.gold_customer_segment_summary,
    gold.gold_regional_performance,
    gold.gold_payment_method_summary,
    gold.gold_feedback_score_distribution,
    gold.gold_feedback_category_csat,
    insights.insight_metrics_report,
    insights.top_five_products,
    insights.prime_split_and_penetration,
    insights.order_status_distribution,
    insights.recent_monthly_revenue,
    risk.business_risk_report,
    silver.silver_orders_enriched,
    silver.silver_customers_clean,
    silver.silver_products_clean,
    silver.silver_feedback_enriched,
    diagnostics.duplicate_key_report,
    diagnostics.orphan_key_report,
    diagnostics.documented_rules_audit,
    diagnostics.quality_trend_by_month,
    diagnostics.revenue_layer_reconciliation,
    validation.quality_check_results,
    validation.failed_check_digest,
    validation.quality_report,
    validation.quarantine_bad_rows,
    validation.valid_orders,
    value_drift.delivery_value_drift,
    exports.masked_customer_export,
    reload.catalog_full_reload,
    reload.catalog_reload_refusal,
    stock_cover.sql_stock_cover,
    billing.restamp_and_reprice_orders,
    billing.order_amount_audit,
    billing.payment_rule_check,
    membership.membership_terms,
    membership.discount_band_check,
    numbering.assign_order_numbers,
    reviews.review_invitation_sample,
    reviews.score_reviews_by_phrase,
    customer_changes.customer_history,
    customer_changes.orders_with_customer_as_of,
    compaction.bronze_compaction,
    erasure.customer_erasure,
    incremental.medallion_incremental_refresh,
    order_changes.orders_upsert,
    order_changes.monthly_revenue_incremental_refresh,
    orphan_replay.quarantine_replay,
    customers.customer_cohort_retention,
    customers.customer_value_ranking,
    customers.customer_identity_clusters,
    estimates.approx_unique_customers,
    estimates.approx_order_value_quantiles,
    estimates.approx_heavy_keys,
    estimates.approx_column_profile,
    members.active_members_by_day,
    members.prime_spend_uplift,
    products.top_products_by_region,
    products.product_ratings_by_channel,
    products.product_risk_flags,
    products.delivery_time_and_satisfaction,
    revenue.category_profit_by_quarter,
    revenue.revenue_cube,
    revenue.category_revenue_growth,
    lineage.lineage_dataset_edges,
    lineage.stale_datasets,
    lineage.lineage_downstream_impact,
    lineage.unmasked_data_trace,
    runs.run_manifests,
    runs.stage_metrics_history,
    forecast.category_revenue_forecast,
    order_loss.order_loss_risk_model,
    recommendations.product_recommendations,
    segments.customer_segments_model,
    sentiment.review_sentiment_model,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
