"""Calendar of the months available for reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import month_start
from reachmill.operators.rows import drop_null_rows
from reachmill.plans.campaigns import normalise
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources


def reporting_calendar(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return labels, date bounds and campaign counts for each month with a finalised campaign.

    ``fetched`` counts the campaigns finalised in the year to date, ``kept`` the subset whose send
    month is in the reporting window, and ``reported`` those sent in the target month.
    """
    campaigns = drop_null_rows(
        normalise(Sources.of(spark, source)["campaigns"]), "finalised_at"
    )
    counts = campaigns.groupBy(
        month_start("finalised_at").alias("finalised"),
        month_start("final_datetime").alias("sent"),
    ).agg(F.expr("count(*) AS campaigns"))
    # A campaign is fetched by every run from the month it was finalised through December.
    runs = counts.selectExpr(
        "*", "explode(sequence(month(finalised), 12)) AS number"
    ).withColumn("target", F.expr("make_date(year(finalised), number, 1)"))
    start_month = 1 if settings.include_january else "least(number, 2)"
    monthly_counts = runs.groupBy("target").agg(
        F.expr("bool_or(finalised = target) AS has_campaigns"),
        F.expr("sum(campaigns) AS fetched"),
        F.expr(
            f"sum(IF(month(sent) BETWEEN {start_month} AND number, campaigns, 0)) AS kept"
        ),
        F.expr("sum(IF(sent = target, campaigns, 0)) AS reported"),
    )
    return monthly_counts.where("has_campaigns").selectExpr(
        "date_format(target, 'yyyy-MM') AS target_month",
        "date_format(target, 'MMMM yyyy') AS month_label",
        "date_format(target, 'MMM') AS month_short",
        "date_format(target, 'dd-MM-yyyy') AS report_date",
        "trunc(target, 'year') AS window_start",
        "add_months(target, 1) AS window_end",
        "add_months(target, 1) + 1 AS run_date",
        *("fetched", "kept", "reported"),
    )
