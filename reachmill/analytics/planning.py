"""Build next month's send list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.analytics.content import unpromoted_content
from reachmill.audits.contacts import unreachable_recipients
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.operators.ordered import running_sum
from reachmill.operators.rows import drop_null_rows, top_per_group
from reachmill.period import Month, MonthLike
from reachmill.plans.audience import load_audience
from reachmill.plans.content import ITEM_KEY, extract_page_views, speciality_links
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder


def send_plan(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    size: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the plan for the month after ``month`` to ``<out>/<YYYY-MM>/send_plan``.

    Each doctor and student is assigned the ``size`` most-read unpromoted items in their speciality
    that they have never opened, on the first of the ``send_channels`` where they are still
    reachable. No messages are sent.
    """
    sources = Sources.of(spark, source)
    month = Month.parse(month)
    failing_channels = (
        unreachable_recipients(spark, sources)
        .groupBy("uid")
        .agg(F.collect_set("channel"))
    )
    available_channels = F.array_except(
        F.lit(list(settings.send_channels)), F.coalesce("failing", F.array())
    )
    users = (
        load_audience(sources)
        .where(F.col("usertype").isin(list(settings.summary_user_types)))
        .join(failing_channels.toDF("uid", "failing"), "uid", "left")
        .select("uid", F.get(available_channels, 0).alias("channel"), "speciality")
    )
    item_specialities = speciality_links(
        sources["content_terms"], sources["lookups"]
    ).distinct()
    candidates = unpromoted_content(spark, sources, month, settings=settings).join(
        item_specialities, ITEM_KEY
    )
    plan = select_top_unread(
        materialize(drop_null_rows(users, "channel", "speciality")),
        materialize(
            drop_null_rows(candidates, "speciality").select(
                "speciality", *ITEM_KEY, "readers"
            )
        ),
        extract_page_views(sources["user_activities"], settings.all_types),
        size,
    )
    return replace_table(
        plan, f"{resolve_output_folder(spark, out)}/{month.plus(1)}/send_plan"
    )


def select_top_unread(
    users: DataFrame, candidates: DataFrame, views: DataFrame, size: int
) -> DataFrame:
    """Select each user's top ``size`` unread candidates without joining users to all candidates.

    If a user has read n of their speciality's candidates, only the top n + size need checking.
    """
    order_cols = ["behind", *ITEM_KEY]
    bucket = F.expr("struct(behind, content_type, shiftright(content_id, 16))")
    rank_input = candidates.selectExpr("*", "-readers AS behind", "1 AS one")
    ranked = materialize(
        running_sum(rank_input, "speciality", order_cols, bucket, "one").selectExpr(
            *candidates.columns, "sum_through AS rank"
        )
    )
    candidate_views = join_skewed(
        views, ranked.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_semi"
    )
    user_reads = join_skewed(
        candidate_views.select("uid", *ITEM_KEY).distinct(), users, "uid"
    )
    read_ranks = materialize(
        join_skewed(user_reads, ranked, ["speciality", *ITEM_KEY]).select("uid", "rank")
    )

    ranks_expr = f"explode(sequence(1, coalesce(count, 0) + {size})) AS rank"
    candidate_ranks = users.join(
        read_ranks.groupBy("uid").count(), "uid", "left"
    ).selectExpr("*", ranks_expr)
    unread_ranks = candidate_ranks.join(read_ranks, ["uid", "rank"], "left_anti")
    top_ranks = materialize(top_per_group(unread_ranks, "uid", ["rank"], size))
    join_key = ["speciality", "rank"]
    selected = join_skewed(
        top_ranks, ranked, join_key, hot=detect_hot_keys(top_ranks, join_key), by="uid"
    )
    return selected.select(
        "uid", "place", "channel", "speciality", *ITEM_KEY, "readers"
    )
