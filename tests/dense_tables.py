"""Generate small, random source tables with a high density of edge cases.

Values are sampled from small pools to produce duplicate keys, tied or boundary timestamps, and
IDs at the 64-bit limits. All strings, including the malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import at

MAX_LONG = 2**63 - 1
USER_IDS = [0, -1, -MAX_LONG, MAX_LONG, 2**32 + 5, *range(1, 45)]
MESSAGE_IDS = [0, -5, MAX_LONG, *range(1, 1500)]
LINK_IDS = [0, MAX_LONG, *range(1, 90)]
ITEM_IDS = [0, -1, MAX_LONG, *range(1, 11)]
TRANSACTION_IDS = ["T1", " t1", "", "7", 'é"', *(f"t{n}" for n in range(160))]
EDGE_CASE_ID_LISTS = [
    "",
    "t3",
    '"t4"',
    "7",
    '[7, 7.0, "7"]',
    "null",
    '["t1"] x',
    "\n",
    '["t\n2"]',
]
UTM_SOURCES = ["", "rehab", "ab", "x_ab", "S1", "x-self", *(f"s{n}" for n in range(50))]
TEXTS = [
    "",
    " ",
    "a\r\nb",
    '"q"',
    "x, y",
    '\\"',
    "#c",
    "not found",
    "None",
    "🩺",
    "￿",
    "Z",
]
TIMESTAMPS = """
    2023-12-31T23:30 2024-01-31T23:30 2024-03-09T21:00 2024-03-10T02:00 2024-04-01 2024-05-02
    2024-05-25 2024-05-31T23:30 2024-06-01 2024-06-02T23:30 2024-06-08 2024-06-15
    2024-06-30T18:30 2024-06-30T23:30 2024-07-01""".split()
LOOKUP_NAMES = {
    "services": "MedWiki,Clinical Videos,Digital CME,Grand Rounds,SPQs,Podcasts,Other".split(
        ","
    ),
    "channels": ["sms", "whatsapp", "email", "SMS"],
    "departments": ["North", "north", None],
    "account_types": ["doctor", "Medical Student", "Doctor", None],
    "usertypes": ["doctor", "staff"],
}
FREE_TEXT_KINDS = """
    mesh specialties content_specialities zones states article_categories sms_templates
    whatsapp_templates email_templates""".split()


def generate_dense_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def row(**choices) -> dict:
        """Sample one value per column, each with a 4% chance of being null instead."""
        return {
            c: rng.choice(v) if rng.random() > 0.04 else None
            for c, v in choices.items()
        }

    def random_timestamp() -> datetime:
        minutes = 30 * rng.choice([0, 0, 1, -1, 2, -11, 48])
        microseconds = rng.choice([0, 0, 0, 1, -1, 500_000])
        return at(rng.choice(TIMESTAMPS)) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    def events(
        count: int, time_column: str, stores: list[str], **choices
    ) -> list[dict]:
        rows = []
        for _ in range(count):
            event_time = random_timestamp()
            event = row(**choices, **{time_column: [event_time]})
            event["loaded_on"] = event_time.date() + timedelta(
                rng.choice([0, 0, 0, 7, 8, -1, 30])
            )
            event |= {"store": rng.choice(stores)} if stores else {}
            rows += [event] * rng.choice([1, 1, 1, 2])
        return rows

    def campaign(campaign_id: int) -> dict:
        request_ids_json = json.dumps(rng.choices(TRANSACTION_IDS, k=rng.randint(1, 3)))
        return {"id": campaign_id} | row(
            name=TEXTS,
            campaign_utmsource=[
                pad + source for source in UTM_SOURCES for pad in ("", " ")
            ],
            campaign_content_id=ITEM_IDS,
            campaign_service_id=range(1, 9),
            campaign_department_id=range(1, 4),
            campaign_channel_id=[1, 1, 2, 2, 3, 4],
            campaign_channel_code=["sms", "SMS", "email", "whatsapp", "push"],
            template_id=range(1, 14),
            final_datetime=[random_timestamp()],
            schedule_date_time=[
                None,
                None,
                None,
                random_timestamp(),
                random_timestamp(),
                random_timestamp() + timedelta(365),
            ],
            final_request_id=(
                EDGE_CASE_ID_LISTS if rng.random() < 0.1 else [request_ids_json]
            ),
        )

    stores = ["primary", "primary", "fallback", "other"]
    url_keys = [f"k{n}" for n in range(80)]
    campaign_labels = [
        source + suffix
        for source in UTM_SOURCES
        for suffix in ("", "", "_final", "_AB")
    ]
    burst_timestamps = [
        at("2024-03-10 02:00") + timedelta(seconds=6 * n) for n in range(30)
    ]
    lookup_ids = range(1, 6)
    return {
        "lookups": [
            {"kind": kind, "id": lookup_id, "name": name}
            | row(content=TEXTS, email_subject=TEXTS)
            for kind, names in (
                LOOKUP_NAMES | dict.fromkeys(FREE_TEXT_KINDS, [*TEXTS, None, "Z"])
            ).items()
            for lookup_id, name in enumerate(names, 1)
        ],
        "campaigns": [
            campaign(campaign_id) for campaign_id in (-3, 0, MAX_LONG, *range(1, 200))
        ],
        "shortlink_dictionaries": [
            row(
                url_key=url_keys,
                campaign=campaign_labels,
                page_id=ITEM_IDS,
                created_at=[random_timestamp()],
            )
            | row(service_code=["s"], user_name=[""])
            for _ in range(200)
        ],
        "shortlink_short_urls": [
            {"id": link_id} | row(url_key=url_keys, created_at=[random_timestamp()])
            for link_id in LINK_IDS
        ],
        "notification_temp": [
            {"id": rng.choice(MESSAGE_IDS), "store": rng.choice(stores)}
            | row(transaction_id=TRANSACTION_IDS, created_at=[random_timestamp()])
            for _ in range(3000)
        ],
        "notification_logs": events(
            5000,
            "logged_at",
            stores,
            temp_id=MESSAGE_IDS,
            status=[1, 1, 2, 2, 3, 3, 3, 4, 9, 12],
            uid=USER_IDS,
            channel=["sms", "￿", "🩺"],
        ),
        "short_url_visits": events(
            3000, "visited_at", [], short_url_id=LINK_IDS, uid=USER_IDS
        )
        + [
            {"loaded_on": "2024-03-10"}
            | row(short_url_id=[1], uid=USER_IDS, visited_at=burst_timestamps)
            for _ in range(2500)
        ],
        "user_data_index": [
            {"uid": uid}
            | row(first_name=TEXTS, crmstatus=[0, 6, MAX_LONG], user_type_id=lookup_ids)
            | row(primary_specialty=lookup_ids, zone_id=lookup_ids, state_id=lookup_ids)
            for uid in USER_IDS[:-3]
        ],
        "user_master": [
            {"user_master_id": uid} | row(master_user_type_id=lookup_ids)
            for uid in USER_IDS
            if uid != 9
        ],
        "content_items": [
            {"content_type": content_type, "content_id": content_id}
            | row(
                title=TEXTS,
                body=[text * 150 for text in TEXTS],
                published_at=[random_timestamp()],
            )
            | row(category_id=range(20), category_text=TEXTS, status=[1, MAX_LONG])
            for content_type in range(10)
            for content_id in ITEM_IDS[:-1]
        ],
        "content_terms": [
            {"bridge": rng.choice(["tag", "tag", "speciality", "Tag"])}
            | row(
                content_type=range(10),
                content_id=ITEM_IDS,
                term_id=range(16),
                tag_status=range(4),
            )
            for _ in range(900)
        ],
        "user_activities": events(
            6000,
            "occurred_at",
            [],
            activity_page_id=ITEM_IDS,
            activity_service_type_id=[2, 2, 11, 3, 6, 7, 13, 15, 17, 1],
            user_data_id=USER_IDS,
        ),
    }
