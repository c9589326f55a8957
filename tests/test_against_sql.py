"""Test jobs against their reference SQL on tables containing nulls and duplicates.

The monthly run, streaming jobs and incremental loads have SQL comparisons in their own test files.
"""

import pytest

from reachmill import analytics, audits, jobs, streaming
from reachmill.sqlspec import load_statement
from tests.support import assert_matches_sql

JOBS = [
    jobs.campaign_base,
    jobs.campaign_links,
    jobs.resolve_messages,
    jobs.delivery_log,
    jobs.content_catalog,
    jobs.user_profiles,
    jobs.last_clicks,
    jobs.message_keys,
    jobs.best_delivery,
    jobs.click_fact,
    jobs.audience,
    jobs.click_rate_summary,
    jobs.report_base,
    jobs.age_report,
    jobs.template_report,
    jobs.age_report_corrected,
    jobs.report_bundle,
    jobs.catalog_new_content_type,
    jobs.campaign_templates,
    jobs.transaction_ids,
    jobs.content_specialities,
    jobs.content_tags,
    jobs.content_reach,
    jobs.reporting_calendar,
    jobs.ingest_with_transform,
    jobs.shortlinks_page_by_offset,
    jobs.users_page_after_key,
    audits.transaction_list_check,
    audits.unresolved_transactions,
    audits.campaign_drop_reasons,
    audits.campaign_families,
    audits.late_click_restatement,
    audits.store_reconciliation,
    audits.broken_references,
    audits.user_type_conflicts,
    audits.link_visitor_mix,
    audits.visit_bursts,
    audits.link_target_mismatches,
    audits.load_delays,
    audits.contact_cap_breaches,
    audits.unreachable_recipients,
    analytics.message_outcomes,
    analytics.campaign_funnel,
    analytics.channel_trend_monthly,
    analytics.engagement_rollup,
    analytics.send_time_response,
    analytics.template_ranking,
    analytics.speciality_targeting,
    analytics.message_fatigue,
    analytics.click_attribution,
    analytics.time_to_click,
    analytics.campaign_read_lift,
    analytics.top_content_by_speciality,
    analytics.tag_reach,
    analytics.unpromoted_content,
    analytics.next_content,
    analytics.content_shelf_life,
    analytics.repeated_promotions,
    analytics.reader_retention,
    analytics.rolling_active_readers,
    analytics.user_engagement_profile,
    analytics.send_plan,
    analytics.holdout_lift,
]

JOBS_WITH_EDGE_CASES = [
    jobs.best_delivery,
    jobs.click_fact,
    jobs.age_report,
    jobs.report_bundle,
    jobs.catalog_new_content_type,
    audits.campaign_drop_reasons,
    audits.visit_bursts,
    audits.contact_cap_breaches,
    audits.unreachable_recipients,
    analytics.message_fatigue,
    analytics.click_attribution,
    analytics.campaign_read_lift,
    analytics.tag_reach,
    analytics.next_content,
    streaming.stream_click_to_read,
    streaming.stream_trending_content,
    streaming.stream_undelivered_alerts,
]


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, untidy, job):
    assert (
        assert_matches_sql(job(spark, untidy), untidy, load_statement(job.__name__)) > 0
    )


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("job", JOBS_WITH_EDGE_CASES, ids=lambda job: job.__name__)
def test_job_handles_ties_and_boundary_values(spark, dense, job):
    assert (
        assert_matches_sql(job(spark, dense), dense, load_statement(job.__name__)) > 0
    )


@pytest.mark.parametrize(
    "job",
    [jobs.monthly_run, jobs.click_fact, jobs.age_report, jobs.template_report],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_with_adaptive_execution(
    spark, untidy, configure, job
):
    configure("spark.sql.adaptive.enabled", True)
    assert (
        assert_matches_sql(job(spark, untidy), untidy, load_statement(job.__name__)) > 0
    )


@pytest.mark.usefixtures("small_hot_keys", "no_broadcasts")
@pytest.mark.parametrize(
    "job",
    [jobs.monthly_run, jobs.report_base, jobs.age_report],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_without_broadcast_joins(spark, untidy, job):
    assert (
        assert_matches_sql(job(spark, untidy), untidy, load_statement(job.__name__)) > 0
    )
