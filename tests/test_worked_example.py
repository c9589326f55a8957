"""Audits and analytics on a small dataset, checked against hand-calculated results.

Campaign 1 sends item 1 by SMS to users 1 and 2 in May. Campaign 2 sends it again in June, and
also to user 3, whose receipt and click are loaded a month late. Campaign 3 is an e-mail recorded
only in the fallback store. Campaigns 4 to 6 are each dropped for a different reason.
"""

from datetime import date

import pytest

from reachmill import ContentType, Settings, analytics, audits, jobs
from reachmill.content_types import STANDARD_TYPES
from tests.support import assert_same_rows, at, rows, write_sources
from tests.test_monthly_rules import (
    campaign,
    make_url_entry,
    item,
    make_message,
    make_receipt,
    make_visit,
)

MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
UNKNOWN = "not found"
MONDAY = "2024-05-06 09:00"
TUESDAY = "2024-06-04 10:00"
WEDNESDAY = "2024-06-05 10:00"
LATE_ARRIVAL = {"loaded_on": "2024-07-05"}
LOOKUP_NAMES = {
    "services": ["MedWiki"],
    "channels": ["sms", "email"],
    "specialties": ["Cardiology", "Oncology"],
    "content_specialities": ["Cardiology"],
    "account_types": ["doctor"],
    "usertypes": ["doctor", "nurse"],
    "zones": ["North"],
    "states": ["Delhi"],
    "mesh": ["heart", "lung"],
}


def make_notification_log(logged_at, *receipt_args):
    return make_receipt(*receipt_args) | {
        "logged_at": logged_at,
        "loaded_on": logged_at[:10],
    }


def clicked(link_id, visited_at, uid):
    return make_visit(link_id, visited_at, uid) | {"loaded_on": visited_at[:10]}


def make_page_view(uid, page, occurred_at, kind=2):
    page = {"activity_service_type_id": kind, "activity_page_id": page}
    return page | {
        "user_data_id": uid,
        "occurred_at": occurred_at,
        "loaded_on": occurred_at[:10],
    }


def make_content_term(content_id, bridge, term_id):
    return dict(
        content_type=1,
        content_id=content_id,
        bridge=bridge,
        term_id=term_id,
        tag_status=1,
    )


def sent(campaign_id, sent_at, utm_source, content_id=0, **overrides):
    fields = {"campaign_utmsource": utm_source, "campaign_content_id": content_id}
    return campaign(campaign_id, final_datetime=sent_at, **fields, **overrides)


TABLES = {
    "lookups": [
        {"kind": kind, "id": lookup_id, "name": name}
        for kind, names in LOOKUP_NAMES.items()
        for lookup_id, name in enumerate(names, 1)
    ],
    "campaigns": [
        sent(1, MONDAY, "a", content_id=1),
        sent(2, TUESDAY, "b", content_id=1),
        sent(3, WEDNESDAY, "b", campaign_channel_id=2),
        sent(4, "2024-06-06", "z"),
        sent(5, "2024-06-07", "a", final_request_id='["t1"]'),
        sent(6, "2024-06-08", "a"),
    ],
    "shortlink_dictionaries": [
        make_url_entry("k1", "a"),
        make_url_entry("k2", "b"),
        make_url_entry("k3", "b", page_id=9),
    ],
    "shortlink_short_urls": [
        dict(id=n, url_key=f"k{n}", created_at=MONDAY) for n in (1, 2, 3)
    ],
    "notification_temp": [
        *(make_message(message_id, "t1") for message_id in (1, 2)),
        *(make_message(message_id, "t2") for message_id in (3, 4, 5)),
        make_message(6, "t3", "fallback"),
        make_message(7, "t6", created_at=None),
    ],
    "notification_logs": [
        make_notification_log(MONDAY, 1, 4, 1),
        make_notification_log(MONDAY, 2, 2, 2),
        make_notification_log(TUESDAY, 3, 2, 1),
        make_notification_log(TUESDAY, 4, 3, 2),
        make_notification_log(TUESDAY, 4, 4, 2, "fallback"),
        make_notification_log(TUESDAY, 5, 1, 3) | LATE_ARRIVAL,
        make_notification_log(WEDNESDAY, 6, 2, 1, "fallback"),
    ],
    "short_url_visits": [
        clicked(1, "2024-05-06 04:00", uid=1),
        clicked(2, "2024-06-04 06:30", uid=1),
        clicked(3, "2024-06-04 04:40", uid=3) | LATE_ARRIVAL,
        clicked(2, "2024-06-04 07:00", uid=9),
        clicked(2, "2024-06-04 07:00", uid=0),
    ],
    "user_data_index": [
        *(
            dict(uid=n, primary_specialty=n, user_type_id=n, zone_id=1, state_id=1)
            for n in (1, 2)
        ),
        {"uid": 3},
    ],
    "campaign_holdouts": [{"campaign_id": 1, "uid": uid} for uid in (2, 3, 3, 0, None)],
    "user_master": [{"user_master_id": n, "master_user_type_id": 1} for n in (1, 2, 4)],
    "content_items": [
        item(content_id, published_at=published_at)
        for content_id, published_at in enumerate(
            ["2024-05-20", "2024-06-01", "2022-01-01", None], 1
        )
    ],
    "content_terms": [
        *(
            make_content_term(content_id, bridge, 1)
            for content_id in (1, 2)
            for bridge in ("speciality", "tag")
        ),
        make_content_term(3, "tag", 2),
    ],
    "user_activities": [
        *(
            make_page_view(1, 1, day)
            for day in ("2024-05-05", "2024-05-07", "2024-06-05")
        ),
        make_page_view(2, 2, "2024-06-05"),
        *[make_page_view(3, 2, "2024-06-10")] * 2,
        make_page_view(0, 1, "2024-06-10"),
    ],
}

EXPECTED = {
    audits.campaign_drop_reasons: (
        "campaign_id outcome fact_rows",
        (2, "reported", 6),
        (3, "other_channel", 2),
        (4, "no_link", 0),
        (5, "messages_owned_elsewhere", 0),
        (6, "no_message", 0),
    ),
    audits.late_click_restatement: (
        "campaign_content_id rows_then rows_now clicks_then clicks_now restated",
        (1, 4, 6, 1, 2, True),
    ),
    audits.unresolved_transactions: (
        "transaction_id reason campaigns primary_messages recovered_messages",
        ("t3", "absent", 1, 0, 1),
        ("t4", "absent", 1, 0, 0),
        ("t6", "incomplete", 1, 0, 0),
    ),
    audits.store_reconciliation: (
        "log_date primary_status fallback_status messages fallback_better",
        (date(2024, 5, 6), "Seen", "absent", 1, False),
        (date(2024, 5, 6), "Delivered", "absent", 1, False),
        (date(2024, 6, 4), "Delivered", "absent", 1, False),
        (date(2024, 6, 4), "Rejected", "Seen", 1, True),
        (date(2024, 6, 4), "Sent", "absent", 1, False),
        (date(2024, 6, 5), "absent", "Delivered", 1, True),
    ),
    audits.broken_references: (
        "child total_rows null_rows orphan_rows orphan_keys",
        ("notification_logs.temp_id", 7, 0, 0, 0),
        ("notification_logs.uid", 7, 0, 0, 0),
        ("short_url_visits.uid", 5, 0, 2, 2),
        ("short_url_visits.short_url_id", 5, 0, 0, 0),
        ("user_activities.user_data_id", 7, 0, 1, 1),
        ("shortlink_dictionaries.url_key", 3, 0, 0, 0),
        ("user_data_index.uid", 3, 0, 1, 1),
    ),
    audits.user_type_conflicts: (
        "profile_type account_type users agrees",
        ("doctor", "doctor", 1, True),
        ("nurse", "doctor", 1, False),
        (UNKNOWN, "no account", 1, False),
        ("no profile", "doctor", 1, False),
    ),
    audits.link_visitor_mix: (
        "shorturl_id recipients recipient_visits other_visits other_visitors anonymous_visits",
        (1, 2, 1, 0, 0, 0),
        (2, 3, 1, 1, 1, 1),
        (3, 3, 1, 0, 0, 0),
    ),
    audits.link_target_mismatches: (
        "campaign_id links stray_links visits stray_visits",
        (2, 2, 1, 4, 1),
    ),
    audits.load_delays: (
        "source_table days_late row_count share_loaded",
        ("notification_logs", 0, 6, 6 / 7),
        ("notification_logs", 31, 1, 1.0),
        ("short_url_visits", 0, 4, 0.8),
        ("short_url_visits", 31, 1, 1.0),
        ("user_activities", 0, 7, 1.0),
    ),
    analytics.campaign_funnel: (
        "campaign_id messages rejected delivered seen clicked delivery_rate department_rank",
        (1, 2, 0, 2, 1, 1, 1.0, 2),
        (2, 3, 1, 1, 0, 2, 1 / 3, 1),
        (3, 1, 0, 1, 0, 1, 1.0, 2),
    ),
    analytics.channel_trend_monthly: (
        "channel_name send_month new_recipients recipients_to_date click_share message_change",
        ("sms", MAY, 2, 2, 0.5, None),
        ("sms", JUNE, 1, 3, 2 / 3, 1),
        ("email", JUNE, 1, 1, 1.0, None),
    ),
    analytics.engagement_rollup: (
        "depth zone state speciality messages recipients campaigns clicked clickers",
        (0, None, None, None, 4, 3, 2, 3, 2),
        (1, "North", None, None, 3, 2, 2, 2, 1),
        (2, "North", "Delhi", None, 3, 2, 2, 2, 1),
        (3, "North", "Delhi", "Cardiology", 2, 1, 2, 2, 1),
        (3, "North", "Delhi", "Oncology", 1, 1, 1, 0, 0),
        (1, UNKNOWN, None, None, 1, 1, 1, 1, 1),
        (2, UNKNOWN, UNKNOWN, None, 1, 1, 1, 1, 1),
        (3, UNKNOWN, UNKNOWN, UNKNOWN, 1, 1, 1, 1, 1),
    ),
    analytics.send_time_response: (
        "channel_name send_weekday send_hour messages clicked lift",
        ("sms", 1, 9, 2, 1, 2 / 3),
        ("sms", 2, 10, 2, 2, 4 / 3),
        ("email", 3, 10, 1, 1, 1.0),
    ),
    analytics.speciality_targeting: (
        "campaign_id on_target off_target unknown_target on_target_clicked off_target_clicked",
        (1, 1, 1, 0, 1, 0),
        (2, 1, 1, 1, 1, 0),
    ),
    analytics.time_to_click: (
        "campaign_id clicked_messages within_hour median_seconds p90_seconds mean_seconds",
        (1, 1, 1, 1800, 1800, 1800.0),
        (2, 2, 1, 600, 7200, 3900.0),
    ),
    analytics.campaign_read_lift: (
        "campaign_id recipients reads_before reads_after readers_before readers_after",
        (1, 2, 1, 1, 1, 1),
        (2, 3, 0, 1, 0, 1),
    ),
    analytics.holdout_lift: (
        "campaign_id recipients recipient_readers controls control_readers lift",
        (1, 2, 1, 1, 0, 0.5),
    ),
    analytics.repeated_promotions: (
        "recipients repeat_recipients first_messages first_clicked repeat_messages repeat_clicked",
        (3, 1, 3, 2, 1, 1),
    ),
    analytics.tag_reach: (
        "tag_name tagged_items readers views",
        ("heart", 2, 3, 6),
        ("lung", 1, 0, 0),
    ),
    analytics.unpromoted_content: (
        "content_id readers type_median last_promoted_at",
        (2, 2, 1.5, None),
    ),
    analytics.content_shelf_life: (
        "age_months items items_read views median_views",
        (0, 1, 1, 3, 3.0),
        (1, 1, 1, 1, 1.0),
        (12, 1, 0, 0, 0.0),
    ),
    analytics.reader_retention: (
        "cohort_month months_later cohort_size active_users",
        (MAY, 0, 1, 1),
        (MAY, 1, 1, 1),
        (JUNE, 0, 2, 2),
    ),
    analytics.rolling_active_readers: (
        "activity_date users_1d users_7d users_30d stickiness",
        (date(2024, 5, 5), 1, 1, 1, 1.0),
        (date(2024, 5, 7), 1, 1, 1, 1.0),
        (date(2024, 6, 5), 2, 2, 2, 1.0),
        (date(2024, 6, 10), 1, 3, 3, 1 / 3),
    ),
    analytics.user_engagement_profile: (
        "uid usertype messages clicked best_channel active_days last_active_at",
        (1, "doctor", 3, 3, "sms", 3, at("2024-06-05")),
        (2, "doctor", 2, 0, None, 1, at("2024-06-05")),
        (3, None, 1, 1, "sms", 1, at("2024-06-10")),
    ),
    analytics.send_plan: (
        "uid place channel speciality content_id readers",
        (1, 1, "whatsapp", "Cardiology", 2, 2),
    ),
    jobs.reporting_calendar: (
        "month_label report_date run_date fetched kept reported",
        ("May 2024", "01-05-2024", date(2024, 6, 2), 1, 1, 1),
        ("June 2024", "01-06-2024", date(2024, 7, 2), 6, 6, 5),
    ),
}


@pytest.fixture(scope="module")
def platform(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("platform"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_results(spark, platform, job):
    columns, *expected = EXPECTED[job]
    assert_same_rows(rows(job(spark, platform), *columns.split()), expected)


def test_three_consecutive_rejections_suppress_channel_for_user(spark, tmp_path):
    rejections = [
        make_notification_log(f"2024-06-1{n}", 10 * uid + n, 3, uid)
        for uid in (1, 2)
        for n in range(3)
    ]
    logs = [
        *TABLES["notification_logs"],
        *rejections,
        make_notification_log("2024-06-11", 21, 2, 2),
    ]
    source_dir = write_sources(tmp_path, **TABLES | {"notification_logs": logs})
    unreachable_df = audits.unreachable_recipients(spark, source_dir)
    assert rows(unreachable_df) == [(1, "sms", 3, at("2024-06-10"), at(WEDNESDAY))]
    settings = Settings(send_channels=("sms", "email"))
    analytics.send_plan(spark, source_dir, out=tmp_path, settings=settings)
    assert rows(spark.read.parquet(f"{tmp_path}/2024-07/send_plan"), "channel") == [
        ("email",)
    ]


def test_next_content_includes_custom_content_type(spark, tmp_path):
    settings = Settings(
        content_types=(*STANDARD_TYPES, ContentType(9, "Quiz", "Quizzes", 21))
    )
    views = [
        make_page_view(1, 1, "2024-06-01 10:00", kind=17),
        make_page_view(1, 5, "2024-06-01 10:05", kind=21),
    ]
    source_dir = write_sources(
        tmp_path, content_items=[item(1, 8), item(5, 9)], user_activities=views
    )
    transitions = analytics.next_content(spark, source_dir, settings=settings)
    assert rows(transitions) == [(8, 1, 1, 9, 5, 1, 1.0)]
