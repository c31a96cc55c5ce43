"""Maps each built-in query that has an exact result to its reference SQL."""

from tallydock.queries import (
    audits,
    basics,
    flows,
    hierarchies,
    landing,
    marts,
    opportunities,
    streams,
    tagging,
)

REFERENCE_SQL_BY_QUERY = {
    flows.end_to_end: flows.DROP_SUPPLIER_MART_SQL,
    flows.end_to_end_own_model: flows.REPAIRED_FLOW_TAGS_SQL,
    flows.end_to_end_restart: flows.DROP_PRODUCT_MART_SQL,
    flows.ingest_audit_publish: flows.DROP_OUTCOMES_SQL,
    flows.build_insights: flows.INSIGHT_ROWS_SQL,
    flows.insights_preview: flows.PREVIEW_COMPARISON_SQL,
    flows.insights_failure_isolation: flows.SURVIVING_TABLES_SQL,
    flows.publish_rollback: flows.ROLLBACK_STAGES_SQL,
    flows.partial_reload_merge: flows.MIXED_PRODUCT_MART_SQL,
    flows.materialize_replace: flows.RELOADED_LINES_SQL,
    flows.sql_query: flows.LINES_PER_PRODUCT_AND_RUN_SQL,
    flows.sql_across_namespaces: flows.UNIT_REVENUE_PER_RUN_SQL,
    flows.publish_run: flows.PUBLISHED_TABLES_SQL,
    landing.route_landing_files: landing.ROUTED_FILES_SQL,
    landing.landing_file_validation: landing.FILE_VALIDATION_SQL,
    landing.csv_infer_schema: landing.INFERRED_SCHEMAS_SQL,
    landing.schema_drift_report: landing.SCHEMA_DRIFT_SQL,
    landing.csv_import: landing.IMPORTED_CATALOG_SQL,
    landing.csv_import_inferred: landing.INFERRED_IMPORT_SQL,
    landing.multi_table_import: landing.STAGED_COLUMNS_SQL,
    landing.csv_import_quarantine: landing.QUARANTINED_RECORDS_SQL,
    landing.raw_zone_archive: landing.ARCHIVE_SUMMARY_SQL,
    landing.rejected_drop_rows: landing.INVALID_LINES_SQL,
    landing.staged_vs_published_diff: landing.LINE_DIFF_SQL,
    landing.line_item_upsert: landing.LINE_HISTORY_SQL,
    landing.product_version_history: landing.PRODUCT_HISTORY_SQL,
    landing.margin_at_order_time: landing.MARGINS_AS_ORDERED_SQL,
    audits.audit_gate: audits.AUDIT_GATE_SQL,
    audits.audit_nulls: audits.AUDIT_NULLS_SQL,
    audits.audit_unique: audits.AUDIT_UNIQUE_SQL,
    audits.audit_references: audits.AUDIT_REFERENCES_SQL,
    audits.product_key_conflicts: audits.PRODUCT_KEY_CONFLICTS_SQL,
    audits.revenue_reconciliation: audits.REVENUE_RECONCILIATION_SQL,
    audits.line_item_repair: audits.LINE_ITEM_REPAIR_SQL,
    marts.top_selling_products: marts.TOP_SELLING_PRODUCTS_SQL,
    marts.top_selling_suppliers: marts.TOP_SELLING_SUPPLIERS_SQL,
    marts.product_revenue_ranking: marts.PRODUCT_REVENUE_RANKING_SQL,
    marts.top_products_per_category: marts.TOP_PRODUCTS_PER_CATEGORY_SQL,
    marts.category_month_revenue: marts.CATEGORY_MONTH_REVENUE_SQL,
    marts.monthly_top_suppliers: marts.MONTHLY_TOP_SUPPLIERS_SQL,
    marts.top_supplier_drilldown: marts.TOP_SUPPLIER_DRILLDOWN_SQL,
    marts.supplier_revenue_split: marts.SUPPLIER_REVENUE_SPLIT_SQL,
    marts.sales_detail_export: marts.SALES_DETAIL_EXPORT_SQL,
    marts.late_lines_restatement: marts.LATE_LINES_RESTATEMENT_SQL,
    marts.table_function: marts.PRODUCT_MARGINS_SQL,
    marts.revenue_change_bridge: marts.REVENUE_BRIDGE_SQL,
    tagging.render_prompt: tagging.RENDER_PROMPT_SQL,
    tagging.product_data_enriched: tagging.PRODUCT_DATA_ENRICHED_SQL,
    tagging.llm_enrich: tagging.TAGGED_DESCRIPTIONS_SQL,
    tagging.llm_enrich_retry: tagging.RETRIED_TAGS_SQL,
    tagging.llm_enrich_errors: tagging.TAGS_WITH_ERRORS_SQL,
    tagging.enrich_repair_failed: tagging.REPAIRED_TAGS_SQL,
    tagging.enrich_changed_only: tagging.REUSED_TAGS_SQL,
    tagging.filter_category: tagging.RETAIL_PRODUCTS_SQL,
    tagging.revenue_by_tag: tagging.REVENUE_BY_TAG_SQL,
    opportunities.account_revenue_mart: opportunities.ACCOUNT_REVENUE_MART_SQL,
    opportunities.declining_accounts: opportunities.DECLINING_ACCOUNTS_SQL,
    opportunities.price_opportunities: opportunities.PRICE_OPPORTUNITIES_SQL,
    opportunities.cross_sell_pairs: opportunities.CROSS_SELL_PAIRS_SQL,
    hierarchies.category_tree_revenue: hierarchies.CATEGORY_TREE_REVENUE_SQL,
    hierarchies.account_group_revenue: hierarchies.ACCOUNT_GROUP_REVENUE_SQL,
    hierarchies.supplier_identity_groups: hierarchies.SUPPLIER_IDENTITY_GROUPS_SQL,
    streams.stream_landing_import: streams.LANDED_LINE_ITEMS_SQL,
    streams.stream_audit_gate: streams.DAILY_AUDIT_SQL,
    streams.stream_latest_line_items: streams.LATEST_LINE_ITEMS_SQL,
    streams.stream_enrich_products: tagging.PRODUCT_DATA_ENRICHED_SQL,
    streams.stream_top_selling_products: marts.TOP_SELLING_PRODUCTS_SQL,
    streams.stream_top_selling_suppliers: streams.SUPPLIER_POSITIONS_SQL,
    streams.stream_hourly_revenue: streams.HOURLY_REVENUE_SQL,
    basics.table_scan: basics.CATALOG_SQL,
    basics.column_scan: basics.AUDITED_COLUMNS_SQL,
    basics.project_alias: basics.LINE_MEASURES_SQL,
    basics.append_column: basics.PROMPT_LENGTHS_SQL,
    basics.join_sales_products: basics.LINES_WITH_PRODUCTS_SQL,
    basics.join_sales_suppliers: basics.PRODUCTS_WITH_SUPPLIERS_SQL,
    basics.group_sum: basics.PRODUCT_TOTALS_SQL,
    basics.regroup_sum: basics.SUPPLIER_TOTALS_SQL,
    basics.sort_desc: basics.SORTED_PRODUCTS_SQL,
    basics.top_k: basics.TOP_TEN_PRODUCTS_SQL,
    basics.count_rows: basics.LINE_COUNT_SQL,
    basics.count_distinct: basics.DISTINCT_IDS_SQL,
    basics.count_nulls: basics.LINE_NULLS_SQL,
}
