"""Entry points for the monthly pipeline, its individual tables, ingestion and maintenance."""

from reachmill.jobs.audience_history import (
    audience_as_of,
    audience_versions,
    record_audience,
)
from reachmill.jobs.backfill import backfill_months
from reachmill.jobs.calendar import reporting_calendar
from reachmill.jobs.deliverables import reload_catalog, report_bundle
from reachmill.jobs.extracts import (
    database_extract,
    ingest_with_transform,
    shortlinks_page_by_offset,
    users_page_after_key,
)
from reachmill.jobs.fact_table import publish_click_fact, refresh_click_fact_month
from reachmill.jobs.incremental import content_reach_incremental, last_clicks_upsert
from reachmill.jobs.intake import campaign_intake, content_source_import
from reachmill.jobs.monthly import monthly_run
from reachmill.jobs.snapshot import source_snapshot
from reachmill.jobs.tables import (
    age_report,
    age_report_corrected,
    audience,
    best_delivery,
    campaign_base,
    campaign_links,
    campaign_templates,
    catalog_new_content_type,
    click_fact,
    click_rate_summary,
    content_catalog,
    content_reach,
    content_specialities,
    content_tags,
    delivery_log,
    last_clicks,
    message_keys,
    report_base,
    resolve_messages,
    template_report,
    transaction_ids,
    user_profiles,
)

__all__ = [
    "age_report",
    "age_report_corrected",
    "audience",
    "audience_as_of",
    "audience_versions",
    "backfill_months",
    "best_delivery",
    "campaign_base",
    "campaign_intake",
    "campaign_links",
    "campaign_templates",
    "catalog_new_content_type",
    "click_fact",
    "click_rate_summary",
    "content_catalog",
    "content_reach",
    "content_reach_incremental",
    "content_source_import",
    "content_specialities",
    "content_tags",
    "database_extract",
    "delivery_log",
    "ingest_with_transform",
    "last_clicks",
    "last_clicks_upsert",
    "message_keys",
    "monthly_run",
    "publish_click_fact",
    "record_audience",
    "refresh_click_fact_month",
    "reload_catalog",
    "report_base",
    "report_bundle",
    "reporting_calendar",
    "resolve_messages",
    "shortlinks_page_by_offset",
    "source_snapshot",
    "template_report",
    "transaction_ids",
    "user_profiles",
    "users_page_after_key",
]
