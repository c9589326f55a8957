"""Declared schemas of the source and stage tables.

Source tables that share a schema are unioned, with ``kind``, ``store``, ``bridge`` or
``content_type`` as the discriminator. All timestamps are local except ``visited_at``, which is UTC.
"""

from pyspark.sql import DataFrame, SparkSession

SOURCE_SCHEMAS = {
    "campaigns": """
        id bigint, name string, campaign_utmsource string, campaign_content_id bigint,
        campaign_service_id bigint, campaign_department_id bigint,
        campaign_campaigntype_id bigint, campaign_channel_id bigint,
        campaign_channel_code string, template_id bigint, campaign_sending_type bigint,
        final_datetime timestamp_ntz, schedule_date_time timestamp_ntz, final_request_id string""",
    "lookups": "id bigint, kind string, name string, content string, email_subject string",
    "shortlink_dictionaries": """
        url_key string, service_code string, page_id bigint, user_name string, campaign string,
        created_at timestamp_ntz""",
    "shortlink_short_urls": "id bigint, url_key string, created_at timestamp_ntz",
    "notification_temp": "id bigint, transaction_id string, created_at timestamp_ntz, store string",
    "notification_logs": """
        temp_id bigint, status bigint, uid bigint, channel string, logged_at timestamp_ntz,
        store string, loaded_on date""",
    "short_url_visits": "short_url_id bigint, uid bigint, visited_at timestamp_ntz, loaded_on date",
    "user_data_index": """
        uid bigint, first_name string, last_name string, gender string, crmstatus bigint,
        zone_id bigint, primary_specialty bigint, city_id bigint, state_id bigint,
        country_id bigint, council_id bigint, user_type_id bigint, degree_id bigint""",
    "user_master": "user_master_id bigint, master_user_type_id bigint",
    "content_items": """
        content_id bigint, content_type bigint, title string, body string, category_id bigint,
        category_text string, published_at timestamp_ntz, status bigint""",
    "content_terms": """
        content_id bigint, content_type bigint, bridge string, term_id bigint,
        tag_status bigint""",
    "user_activities": """
        activity_page_id bigint, activity_service_type_id bigint, user_data_id bigint,
        occurred_at timestamp_ntz, loaded_on date""",
    "campaign_holdouts": "campaign_id bigint, uid bigint",
}

# Columns of a unioned table that only some of its parts provide.
OPTIONAL_PART_COLUMNS = {
    "lookups": {"content", "email_subject"},
    "content_items": {"body", "category_id", "category_text"},
    "content_terms": {"tag_status"},
}

_CAMPAIGN_NAME_FIELDS = """
    campaign_id bigint, name string, campaign_utmsource string, department_name string,
    service_name string, campaign_content_id bigint, campaign_type string, channel_name string"""
_CAMPAIGN_SEND_FIELDS = """
    final_datetime timestamp_ntz, sending_type string, template_name string,
    template_content string, final_date date, final_time string"""
_CAMPAIGN_FIELDS = (
    f"{_CAMPAIGN_NAME_FIELDS}, transaction_id string, {_CAMPAIGN_SEND_FIELDS}"
)
_MESSAGE_FIELDS = (
    "campaign_id bigint, transaction_id string, id bigint, created_at timestamp_ntz"
)
_RECEIPT_FIELDS = "temp_id bigint, status string, uid bigint, channel string"
_ENGAGEMENT_FIELDS = """
    count_uid bigint, distinct_uid bigint, count_user_clicked bigint, unique_campaign_id bigint,
    report_date string"""

STAGE_SCHEMAS = {
    "campaign_base": _CAMPAIGN_FIELDS,
    "campaign_links": f"""
        {_CAMPAIGN_FIELDS}, shorturl_id bigint, url_key string, service_code string, page_id bigint,
        user_name string, created_at timestamp_ntz""",
    "resolve_messages": _MESSAGE_FIELDS,
    "delivery_log": f"{_MESSAGE_FIELDS}, {_RECEIPT_FIELDS}",
    "content_catalog": """
        type_id bigint, title string, description string, category_name string,
        publication_date string, status bigint, specialities string, type string,
        primary_tag string, secondary_tag string, reach bigint, popularity bigint""",
    "user_profiles": """
        user_master_id bigint, first_name string, last_name string, user_type string,
        crmstatus string, degree_name string, sex string, zone string, speciality string,
        city string, state string, country string, medical_council string""",
    "last_clicks": "short_url_id bigint, uid bigint, click_date date, click_time string",
    "message_keys": "campaign_id bigint, transaction_id string, temp_id bigint",
    "best_delivery": f"{_MESSAGE_FIELDS}, {_RECEIPT_FIELDS}",
    "click_fact": f"""
        {_CAMPAIGN_NAME_FIELDS}, {_CAMPAIGN_SEND_FIELDS}, shorturl_id bigint, url_key string,
        user_name string, {_RECEIPT_FIELDS}, transaction_id string, click_date date, click_time string,
        user_clicked bigint""",
    "click_rate_summary": """
        campaign_id bigint, speciality string, service_name string, campaign_content_id bigint,
        usertype string, uid_count bigint, user_clicked_count bigint, click_rate double""",
    "age_report": f"""
        service_name string, campaign_content_id bigint, speciality string, month_diff string,
        {_ENGAGEMENT_FIELDS}""",
    "template_report": f"""
        service_name string, campaign_content_id bigint, channel_name string,
        template_content string, {_ENGAGEMENT_FIELDS}""",
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema of simple types into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


def get_stage_columns(stage: str) -> list[str]:
    return list(parse_column_types(STAGE_SCHEMAS[stage]))


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in parse_column_types(schema).items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
