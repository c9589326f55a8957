"""Select the campaigns for a monthly run and enrich them with lookup names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.functions.codes import translate
from reachmill.functions.text import NOT_FOUND, or_default, strip_whitespace
from reachmill.functions.times import time_of_day, within
from reachmill.operators.joins import with_lookup_names
from reachmill.operators.rows import drop_null_rows
from reachmill.period import Month
from reachmill.settings import Settings
from reachmill.sources.schemas import get_stage_columns

# The lookup kind that holds each channel's templates.
TEMPLATE_KINDS = {
    "sms": "sms_templates",
    "whatsapp": "whatsapp_templates",
    "platform": "platform_templates",
    "email": "email_templates",
}

SENDING_TYPES = {0: "instant", 1: "schedule"}

# Placeholders that report users expect: one for missing text, and one for the template fields
# of a channel that has no templates.
MISSING_TEXT = "None"
MISSING_TEMPLATE_KIND = "nan"


def normalise(campaigns: DataFrame) -> DataFrame:
    """Normalise campaign column names and values for the pipeline.

    ``final_datetime`` becomes the effective send time, and its source value is ``finalised_at``.
    ``transaction_id`` still holds the campaign's full JSON array.
    """
    renamed = campaigns.withColumnsRenamed(
        {
            "id": "campaign_id",
            "final_request_id": "transaction_id",
            "final_datetime": "finalised_at",
        }
    )
    return renamed.withColumns(
        {
            "final_datetime": F.expr("coalesce(schedule_date_time, finalised_at)"),
            "campaign_utmsource": strip_whitespace("campaign_utmsource"),
            "campaign_content_id": F.expr("coalesce(campaign_content_id, 0)"),
        }
    )


def is_finalised_this_year(month: Month) -> Column:
    return within("finalised_at", month.year_start, month.end)


def is_in_reporting_window(month: Month, settings: Settings) -> Column:
    """Match campaigns finalised in the year to date and sent from February through ``month``.

    The year of the send time is ignored. January is included only for a January run or when
    ``settings.include_january`` is set.
    """
    first_month = 1 if settings.include_january or month.number == 1 else 2
    is_sent_in_window = F.expr(
        f"month(final_datetime) BETWEEN {first_month} AND {month.number}"
    )
    return is_finalised_this_year(month) & is_sent_in_window


def filter_traceable(campaigns: DataFrame) -> DataFrame:
    """Keep campaigns with non-null join keys for both links and messages."""
    return drop_null_rows(campaigns, "campaign_utmsource", "transaction_id")


def with_templates(campaigns: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the template name and content from the lookup for each campaign's channel code.

    Email templates use their subject as the content. A single join covers all four channels.
    """
    templates = lookups.where(F.col("kind").isin(*TEMPLATE_KINDS.values())).selectExpr(
        "kind AS template_kind",
        "id AS template_id",
        "name AS template_name",
        f"IF(kind = '{TEMPLATE_KINDS['email']}', email_subject, content) AS template_content",
    )
    kind = translate(F.lower("campaign_channel_code"), TEMPLATE_KINDS)
    placeholder = F.expr(
        f"IF(template_kind IS NULL, '{MISSING_TEMPLATE_KIND}', '{MISSING_TEXT}')"
    )
    return (
        campaigns.withColumn("template_kind", kind)
        .join(templates, ["template_kind", "template_id"], "left")
        .withColumns(
            {
                c: F.coalesce(c, placeholder)
                for c in ("template_name", "template_content")
            }
        )
        .drop("template_kind")
    )


def with_service_and_channel(campaigns: DataFrame, lookups: DataFrame) -> DataFrame:
    lookup_specs = {
        "service_name": ("campaign_service_id", "services"),
        "channel_name": ("campaign_channel_id", "channels"),
    }
    enriched = with_lookup_names(campaigns, lookups, lookup_specs)
    return enriched.fillna({"service_name": NOT_FOUND, "channel_name": MISSING_TEXT})


def build_campaign_base(campaigns: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build the ``campaign_base`` rows, with lookup names resolved and nulls filled."""
    lookup_specs = {
        "department_name": ("campaign_department_id", "departments"),
        "campaign_type": ("campaign_campaigntype_id", "campaigntypes"),
    }
    enriched = with_lookup_names(
        with_service_and_channel(campaigns, lookups), lookups, lookup_specs
    )
    send_cols = {
        "sending_type": or_default(
            translate("campaign_sending_type", SENDING_TYPES), "unknown"
        ),
        "final_date": F.to_date("final_datetime"),
        "final_time": time_of_day("final_datetime"),
    }
    return (
        with_templates(enriched, lookups)
        .withColumns(send_cols)
        .select(*get_stage_columns("campaign_base"))
        .fillna(
            {
                "name": MISSING_TEXT,
                "campaign_type": MISSING_TEXT,
                "department_name": NOT_FOUND,
            }
        )
    )
