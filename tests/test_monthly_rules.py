"""Test the monthly pipeline's business rules on small inputs with hand-computed results."""

from datetime import date

import pytest

from reachmill import ContentType, MonthPlan, Settings, audits, jobs
from reachmill.errors import SourceError
from reachmill.plans import messages
from reachmill.settings import DEFAULTS
from tests.support import rows, write_sources

LOOKUPS = [
    {"kind": "services", "id": 1, "name": "MedWiki"},
    {"kind": "services", "id": 5, "name": "SPQs"},
    {"kind": "channels", "id": 1, "name": "sms"},
    {"kind": "sms_templates", "id": 1, "name": "short", "content": "text"},
    {
        "kind": "email_templates",
        "id": 1,
        "name": "long",
        "content": "body",
        "email_subject": "re",
    },
    {"kind": "specialties", "id": 1, "name": "Cardiology"},
    {"kind": "account_types", "id": 1, "name": "doctor"},
    *(
        {"kind": "mesh", "id": n, "name": name}
        for n, name in enumerate(["y", "x", None])
    ),
    *(
        {"kind": "content_specialities", "id": n, "name": v}
        for n, v in enumerate(["b", "a", None])
    ),
]


def campaign(campaign_id, **overrides):
    return {
        "id": campaign_id,
        "campaign_utmsource": "x",
        "campaign_content_id": 1,
        "campaign_service_id": 1,
        "campaign_channel_id": 1,
        "campaign_channel_code": "sms",
        "template_id": 1,
        "final_datetime": "2024-06-01",
        "final_request_id": f'["t{campaign_id}"]',
    } | overrides


def make_url_entry(url_key, utm_source="x", **overrides):
    metadata = {"service_code": "s", "page_id": 1, "user_name": "editor"}
    return (
        {"url_key": url_key, "campaign": utm_source, "created_at": "2024-01-01"}
        | metadata
        | overrides
    )


def make_message(message_id, transaction_id, store="primary", created_at="2024-06-01"):
    return {
        "id": message_id,
        "transaction_id": transaction_id,
        "store": store,
        "created_at": created_at,
    }


def make_receipt(temp_id, status, uid=1, store="primary"):
    return {
        "temp_id": temp_id,
        "status": status,
        "uid": uid,
        "channel": "sms",
        "store": store,
    }


def item(content_id, content_type=1, published_at="2024-05-20", **fields):
    return dict(
        content_id=content_id,
        content_type=content_type,
        published_at=published_at,
        **fields,
    )


def make_visit(short_url_id, visited_at="2024-06-02", uid=1):
    return {"short_url_id": short_url_id, "uid": uid, "visited_at": visited_at}


@pytest.fixture
def sources(tmp_path):
    """Return a function that writes the source tables, with optional per-table overrides.

    The defaults describe one SMS campaign with one link and one message to one doctor.
    """
    default_tables = {
        "lookups": LOOKUPS,
        "campaigns": [campaign(1)],
        "shortlink_dictionaries": [make_url_entry("k1")],
        "shortlink_short_urls": [
            {"id": n, "url_key": f"k{n}", "created_at": "2024-01-01"}
            for n in range(1, 10)
        ],
        "notification_temp": [make_message(n, f"t{n}") for n in range(1, 10)],
        "notification_logs": [make_receipt(n, 2) for n in range(1, 10)],
        "user_data_index": [{"uid": 1, "primary_specialty": 1}, {"uid": 2}, {"uid": 0}],
        "user_master": [
            {"user_master_id": n, "master_user_type_id": 1} for n in range(3)
        ],
        "content_items": [item(1)],
    }
    return lambda **overrides: write_sources(tmp_path, **default_tables | overrides)


def test_missing_values_become_placeholders_or_drop_the_campaign(spark, sources):
    source_dir = sources(
        campaigns=[
            campaign(1, campaign_channel_code="EMAIL"),
            campaign(2, template_id=9, campaign_service_id=None),
            campaign(3, campaign_channel_code="sms ", campaign_content_id=None),
            campaign(4, campaign_utmsource=None),
            campaign(5, final_request_id=None),
        ]
    )
    base_df = MonthPlan(spark, source_dir, "2024-06").campaign_base
    assert rows(
        base_df,
        "campaign_id",
        "service_name",
        "template_content",
        "campaign_content_id",
    ) == [
        (1, "MedWiki", "re", 1),
        (2, "not found", "None", 1),
        (3, "MedWiki", "nan", 0),
    ]


def test_window_filters_on_stored_timestamp_and_send_month(spark, sources):
    source_dir = sources(
        campaigns=[
            campaign(1, final_datetime="2024-01-31"),
            campaign(2, final_datetime="2024-02-01"),
            campaign(3, final_datetime="2024-06-30 23:59:59"),
            campaign(4, final_datetime="2024-07-01"),
            campaign(5, final_datetime="2023-12-30", schedule_date_time="2024-02-02"),
            campaign(6, final_datetime="2024-01-05", schedule_date_time="2031-03-01"),
        ]
    )

    def get_campaign_ids(month, settings=DEFAULTS):
        return [
            n
            for (n,) in rows(
                MonthPlan(spark, source_dir, month, settings).window, "campaign_id"
            )
        ]

    assert get_campaign_ids("2024-06") == [2, 3, 6]
    assert get_campaign_ids("2024-01") == [1]
    assert get_campaign_ids("2024-06", Settings(include_january=True)) == [1, 2, 3, 6]


def test_links_exclude_test_variants_before_stripping_release_suffix(spark, sources):
    labels = ["x_self", "x_AB", "rehab", "ab", "x_ab_final", "x_final_final", "x_final"]
    utm_sources = ["x_self", "x_AB", "rehab", "ab", "x_ab", "x_final", " x\t"]
    source_dir = sources(
        campaigns=[
            campaign(n, campaign_utmsource=source)
            for n, source in enumerate(utm_sources, 1)
        ],
        shortlink_dictionaries=[
            *(make_url_entry(f"k{n}", label) for n, label in enumerate(labels, 1)),
            make_url_entry("k8", user_name=None),
            make_url_entry("k9", created_at="2023-12-31 23:59:59"),
        ],
    )
    common_links = [(4, 4), (5, 5), (6, 6), (7, 7)]
    for settings, extra_links in (
        (DEFAULTS, []),
        (Settings(literal_test_suffixes=True), [(3, 3)]),
    ):
        links_df = MonthPlan(spark, source_dir, "2024-06", settings).campaign_links
        assert (
            rows(links_df, "campaign_id", "shorturl_id") == extra_links + common_links
        )


def test_strict_mode_rejects_malformed_transaction_list_in_window(spark, sources):
    # The malformed transaction lists are synthetic test data.
    source_dir = sources(
        campaigns=[
            campaign(1, final_request_id="['t1']", final_datetime="2023-06-01"),
            campaign(2, final_request_id='["t2"] x'),
        ]
    )
    strict_settings = Settings(strict_transaction_lists=True)
    for job in (
        jobs.resolve_messages,
        jobs.backfill_months,
        audits.transaction_list_check,
    ):
        with pytest.raises(SourceError, match="campaign 2 "):
            job(spark, source_dir, settings=strict_settings)
    assert (
        audits.transaction_list_check(
            spark, source_dir, "2024-05", strict_settings
        ).count()
        == 2
    )


def test_fallback_messages_fill_missing_and_incomplete_transactions(spark, sources):
    source_dir = sources(
        campaigns=[
            campaign(1, final_request_id='["whole", "gappy", "absent", "lost"]')
        ],
        notification_temp=[
            *(make_message(1, "whole"), make_message(2, "whole", "fallback")),
            *(make_message(3, "gappy"), make_message(4, "gappy", created_at=None)),
            *(
                make_message(3, "gappy", "fallback"),
                make_message(5, "absent", "fallback"),
            ),
        ],
    )
    resolved_df = MonthPlan(spark, source_dir, "2024-06").resolve_messages
    assert rows(resolved_df, "id") == [(1,), (3,), (3,), (5,)]


@pytest.mark.parametrize("per_recipient", [False, True])
def test_best_receipts_from_plan_and_delivery_log_match(spark, sources, per_recipient):
    source_dir = sources(
        campaigns=[campaign(n) for n in range(1, 7)],
        notification_logs=[
            *(
                make_receipt(1, 1),
                make_receipt(1, 3),
                make_receipt(1, 4, uid=2, store="fallback"),
            ),
            *(make_receipt(2, 1, uid=None), make_receipt(2, 4, store="fallback")),
            *(
                make_receipt(3, 4, store="fallback"),
                make_receipt(3, 2, store="fallback"),
            ),
            *(
                make_receipt(4, 4, uid=7),
                make_receipt(4, 4, uid=3),
                make_receipt(4, None, uid=1),
            ),
            *(make_receipt(5, 9), make_receipt(5, 12)),
        ],
    )
    plan = MonthPlan(
        spark, source_dir, "2024-06", Settings(receipt_per_recipient=per_recipient)
    )
    expected = [(1, "Sent", 1), (3, "Seen", 1), (4, "Seen", 3), (5, "12", 1)]
    expected = sorted(expected + [(4, "Seen", 7)] * per_recipient)

    def deduplicate(log_df):
        return messages.best_delivery(
            log_df, messages.select_best_receipts_from_log(log_df, plan.settings)
        )

    for best_df in (plan.best_delivery, deduplicate(deduplicate(plan.delivery_log))):
        assert rows(best_df, "id", "status", "uid") == expected


def test_earlier_campaign_without_links_still_owns_shared_transaction(spark, sources):
    may_campaign = campaign(
        5, final_datetime="2024-05-01", campaign_utmsource="unlinked"
    )
    source_dir = sources(
        campaigns=[may_campaign, campaign(9, final_request_id='["t5", "t9"]')]
    )
    plan = MonthPlan(spark, source_dir, "2024-06")
    assert rows(plan.message_keys) == [(5, "t5", 5), (9, "t9", 9)]
    assert rows(plan.report_base, "campaign_id", "temp_id") == [(9, 9)]


def test_clicks_are_counted_per_link_regardless_of_delivery_status(spark, sources):
    source_dir = sources(
        shortlink_dictionaries=[
            make_url_entry("k1"),
            make_url_entry("k2"),
            make_url_entry("k3"),
        ],
        notification_logs=[make_receipt(1, 3)],
        short_url_visits=[
            *(make_visit(1, "2024-06-30 10:00"), make_visit(1, "2024-06-30 18:30")),
            *(make_visit(2, "2024-01-01"), make_visit(3, None), make_visit(3, uid=2)),
        ],
    )
    plan = MonthPlan(spark, source_dir, "2024-06")
    assert rows(
        plan.click_fact, "shorturl_id", "click_date", "click_time", "user_clicked"
    ) == [
        (1, date(2024, 7, 1), "00:00:00", 1),
        (2, date(2024, 1, 1), "05:30:00", 1),
        (3, None, None, 0),
    ]
    assert rows(plan.click_rate_summary) == [
        (1, "Cardiology", "MedWiki", 1, "doctor", 1, 2, 200.0)
    ]


def test_reports_by_age_and_template(spark, sources):
    publish_dates = [
        "2024-07-01",
        "2024-05-01",
        "2024-04-30",
        "2024-03-01",
        "2024-02-29",
        None,
    ]
    source_dir = sources(
        campaigns=[
            *(campaign(n, campaign_content_id=n) for n in range(1, 7)),
            campaign(7, campaign_service_id=5),
            campaign(8, final_request_id='["t8", "t8"]'),
        ],
        content_items=[
            *(item(n, 1, day) for n, day in enumerate(publish_dates, 1)),
            item(1, 5),
        ],
        notification_logs=[
            *(make_receipt(n, 2) for n in range(1, 8)),
            make_receipt(8, 2, uid=2),
        ],
    )
    plan = MonthPlan(spark, source_dir, "2024-06")
    columns = ("service_name", "campaign_content_id", "month_diff", "count_uid")
    expected = [
        ("MedWiki", n, age, 1) for n, age in enumerate(["1", "1", "2", "3", "3+"], 1)
    ]
    assert rows(plan.age_report, *columns) == expected
    # User 2 has no speciality, and their transaction is listed twice.
    assert rows(plan.template_report)[0] == (
        "MedWiki",
        1,
        "sms",
        "text",
        3,
        2,
        0,
        2,
        "01-06-2024",
    )

    report_df = MonthPlan(
        spark, source_dir, "2024-06", Settings(include_spqs=True)
    ).age_report
    assert rows(report_df, *columns) == [*expected, ("SPQs", 1, "1", 1)]


def test_catalog_term_lists_and_placeholders_with_new_content_type(spark, sources):
    def make_terms(content_type, content_id, bridge, term_ids, tag_status=None):
        base_row = {
            "content_type": content_type,
            "content_id": content_id,
            "bridge": bridge,
        }
        return [
            base_row | {"term_id": term_id, "tag_status": tag_status}
            for term_id in term_ids
        ]

    page_view = {"activity_service_type_id": 2, "activity_page_id": 1}
    source_dir = sources(
        content_items=[
            *(
                item(0),
                item(1, body="🩺" * 300),
                item(2, published_at=None),
                item(0, 7),
            ),
            item(1, 9, body="hidden", category_text="quiz"),
        ],
        content_terms=[
            *make_terms(1, 1, "speciality", [0, 1, 0, 2]),
            *make_terms(1, 1, "tag", [0, 1, 1, 2, 99], tag_status=1),
            *make_terms(1, 2, "speciality", [2]),
            *make_terms(7, 0, "speciality", [2]),
        ],
        user_activities=[
            page_view | {"user_data_id": uid} for uid in (1, 1, 2, 0, None)
        ],
    )
    catalog_df = jobs.catalog_new_content_type(
        spark, source_dir, ContentType(9, "Quiz", "Quizzes", 21)
    )
    columns = "type type_id description category_name specialities primary_tag reach popularity"
    assert rows(catalog_df, *columns.split()) == [
        ("MedWiki", 1, "🩺" * 200, "not found", "a, b", "x, x, y", 2, 3),
        ("MedWiki", 2, "", "not found", "", "not found", 0, 0),
        ("Quiz", 1, "", "quiz", "not found", "not found", 0, 0),
        ("Training", 0, "", "none", "not found", "not found", 0, 0),
    ]
