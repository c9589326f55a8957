"""Cohort-based content recommendations.

Scoring every item for every user would be a cross join, and pairing the items of a reader is
quadratic too. Instead, readers are grouped into *cohorts* (the ``circle`` column): one for each of
their most recently read items. Each cohort ranks the items its members have read, weighted by
recency, and a reader is recommended the items with the highest total across their cohorts. Every
step is linear in the number of reads, the number of cohorts grows with the catalog, and all sums
are over integers, so the result does not depend on the cluster.

Reads are shuffled to each of the reader's cohorts, and rankings to each of the cohort's members.
Both are shuffled once, as arrays of encoded items, and exploded only in the task that aggregates
and ranks them.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmill.functions.times import midnight
from reachmill.models.training import report_metrics
from reachmill.operators.hot_keys import detect_hot_keys, get_hot_key_threshold, salt
from reachmill.operators.joins import join_skewed
from reachmill.operators.ordered import running_sum
from reachmill.operators.parallel import estimate_num_tasks
from reachmill.operators.ranks import PackedRank
from reachmill.operators.rows import drop_null_rows, union_by_name, top_per_group
from reachmill.period import Month, MonthLike
from reachmill.plans.content import ITEM_KEY, filter_known_items, extract_page_views
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder

COHORTS_PER_READER = 8
HALF_LIFE_DAYS = 30
# Added to each cohort's member count to shrink the scores of small cohorts toward zero.
SMOOTHING_PSEUDO_COUNT = 10

# The cohort of all readers. Its ranking breaks ties and backfills short recommendation lists.
GLOBAL_COHORT = "everyone"

_LIST_ORDER = ["behind", "lot", *ITEM_KEY]
# Each page is one row, sized so that most readers need only one page of each ranking.
_RANKS_PER_PAGE = 128


def content_recommendations(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    size: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend unread items to each reader, training only on reads before the month.

    Recommendations that the reader went on to read are reported as hits.
    """
    sources = Sources.of(spark, source)
    month = Month.parse(month)
    folder = f"{resolve_output_folder(spark, out)}/content_recommendations/{month}"
    is_prior = F.col("occurred_at") < midnight(month.start)
    days_ago = F.datediff(
        F.lit(month.start), F.max(F.when(is_prior, F.to_date("occurred_at")))
    )
    views = drop_null_rows(
        extract_page_views(sources["user_activities"], settings.all_types),
        "occurred_at",
    )
    user_items = views.groupBy("uid", *ITEM_KEY).agg(
        days_ago.alias("days_ago"), F.bool_or(~is_prior).alias("read_later")
    )
    hot_keys = detect_hot_keys(views, ITEM_KEY)
    interactions = materialize(
        filter_known_items(user_items, sources["content_items"], hot_keys, by="uid")
    )
    history = drop_null_rows(interactions, "days_ago")

    members = replace_table(assign_cohorts(history), f"{folder}/model/members")
    rankings = replace_table(
        rank_cohort_items(history, members), f"{folder}/model/lists"
    )
    saved = replace_table(
        recommend(members, rankings, history, size), f"{folder}/recommendations"
    )
    hits = saved.join(
        interactions.where("read_later"), ["uid", *ITEM_KEY], "left_semi"
    ).count()
    report_metrics(spark, folder, {"hits": hits})
    return saved


def assign_cohorts(history: DataFrame) -> DataFrame:
    """Return one row per reader and cohort (``circle``), with their item count as ``items``."""
    item_counts = history.groupBy("uid").agg(F.expr("count(*) AS items"))
    latest_reads = top_per_group(
        history, "uid", ["days_ago", *ITEM_KEY], COHORTS_PER_READER
    )
    cohort = F.concat_ws("/", *ITEM_KEY).alias("circle")
    return latest_reads.join(item_counts, "uid").select("uid", "items", cohort)


def rank_cohort_items(history: DataFrame, members: DataFrame) -> DataFrame:
    """Return every item each cohort has read, with its ``points`` per member and 1-based ``rank``.

    ``most_items`` is the maximum number of items read by any one member of the cohort.
    """
    spark, (encoded_item, decoded_key) = history.sparkSession, _build_item_encoding(
        history
    )
    members = _with_global_cohort(members)
    agg_exprs = "count(*) AS members", "sum(items) AS reads", "max(items) AS most_items"
    cohort_stats = materialize(members.groupBy("circle").agg(*map(F.expr, agg_exprs)))
    hot_cohorts = materialize(
        cohort_stats.where(F.col("reads") >= get_hot_key_threshold(spark))
    )
    num_reads = history.count()
    tasks = estimate_num_tasks(spark, num_reads)
    cohort_tasks = estimate_num_tasks(spark, num_reads * COHORTS_PER_READER)
    reader_items = materialize(
        _collect_reader_items(history.withColumn("item", encoded_item), tasks)
    )

    def join_reader_items(cohort_members: DataFrame) -> DataFrame:
        return join_skewed(
            reader_items, cohort_members.select("uid", "circle"), "uid", tasks=tasks
        ).drop("uid")

    def sum_item_points(cohort_items: DataFrame, *keys: str) -> DataFrame:
        exploded = cohort_items.selectExpr(*keys, "inline(arrays_zip(item, points))")
        totals = exploded.groupBy(*keys, "item").agg(F.expr("sum(points) AS points"))
        sort_keys = {"behind": -F.col("points"), "lot": F.hash(*ITEM_KEY)}
        return totals.select(*keys, *decoded_key, "points").withColumns(sort_keys)

    # Partition by cohort so that each small cohort is aggregated and ranked in a single task.
    join_inputs = join_reader_items(
        members.join(hot_cohorts, "circle", "left_anti")
    ), cohort_stats.drop("reads")
    cohort_items, stats = (df.repartition(cohort_tasks, "circle") for df in join_inputs)
    rank = F.row_number().over(Window.partitionBy("circle").orderBy(*_LIST_ORDER))
    small_rankings = sum_item_points(
        cohort_items.join(stats, "circle"), *stats.columns
    ).withColumn("rank", rank)

    totals = sum_item_points(
        join_reader_items(members.join(hot_cohorts, "circle", "left_semi")), "circle"
    )
    with_ones = materialize(totals).withColumn("one", F.lit(1))
    bucket = F.expr("struct(behind, shiftright(lot, 26))")
    ranked = running_sum(with_ones, "circle", _LIST_ORDER, bucket, "one")
    hot_rankings = join_skewed(
        ranked.withColumnRenamed("sum_through", "rank"), hot_cohorts, "circle"
    )
    return union_by_name([small_rankings, hot_rankings]).selectExpr(
        "circle",
        *ITEM_KEY,
        f"1 + 1000000 * points div (members + {SMOOTHING_PSEUDO_COUNT}) AS points",
        "rank",
        "most_items",
    )


def recommend(
    members: DataFrame, rankings: DataFrame, history: DataFrame, size: int
) -> DataFrame:
    """Return each reader's ``size`` highest-scoring unread items from their cohorts' top items.

    For a reader of n items, the top n + ``size`` entries of a ranking hold enough unread
    candidates, so only those are scanned.
    """
    spark = history.sparkSession
    top_items = rankings.where(f"rank <= most_items + {size}")
    encoded_item, decoded_key = _build_item_encoding(
        union_by_name([top_items[ITEM_KEY], history[ITEM_KEY]])
    )
    num_candidates = members.selectExpr(f"sum(items + {size})").first()[0] or 0
    depths = _with_global_cohort(members).selectExpr(
        "uid", "circle", f"items + {size} AS depth"
    )
    candidates = _collect_candidate_items(
        depths,
        top_items.withColumn("item", encoded_item),
        estimate_num_tasks(spark, history.count()),
    )
    cohort_points, global_points = (
        f"sum(IF({condition}, points, 0))" for condition in ("NOT general", "general")
    )
    unread = (
        union_by_name([candidates, history.select("uid", encoded_item.alias("read"))])
        .repartition(estimate_num_tasks(spark, num_candidates), "uid")
        .selectExpr("*", "posexplode(coalesce(item, array(read))) AS (line, listed)")
        .selectExpr(
            "uid", "general", "read", "listed AS item", "points[line] AS points"
        )
        .groupBy("uid", "item")
        # Scale global points to below 1 so they never outweigh a point from the reader's cohorts.
        .agg(
            F.expr(
                f"{cohort_points} + {global_points} / ({global_points} + 1) AS score"
            ),
            F.count("read").alias("read"),
        )
        .where("read = 0")
    )
    recommendations = top_per_group(unread, "uid", [F.desc("score"), "item"], size)
    return recommendations.select("uid", "place", *decoded_key, "score")


def _build_item_encoding(df: DataFrame) -> tuple[Column, list[Column]]:
    """Return the narrowest order-preserving item key encoding, and columns that decode ``item``."""
    bounds = df.select(
        *(F.array(F.min(name), F.max(name)) for name in ITEM_KEY)
    ).first()
    domains = {
        name: range(low or 0, (high or 0) + 1)
        for name, (low, high) in zip(ITEM_KEY, bounds)
    }
    if (packed_rank := PackedRank.of(ITEM_KEY, domains)) is None:
        return F.struct(*ITEM_KEY), [F.col(f"item.{name}") for name in ITEM_KEY]
    dtype = (
        "int"
        if math.prod(len(ids) + 1 for ids in domains.values()) < 2**31
        else "bigint"
    )
    return packed_rank.pack().cast(dtype), packed_rank.unpack("item", dict(df.dtypes))


def _collect_reader_items(history: DataFrame, tasks: int) -> DataFrame:
    """Collect ``item`` and ``points`` arrays per reader, salting hot readers into several rows."""
    points = f"tinyint(ceil(16 * pow(0.5, days_ago / {HALF_LIFE_DAYS}))) AS points"
    hot_keys = detect_hot_keys(history, "uid")
    group_keys = ["uid"] if hot_keys is None else ["uid", "part"]
    return (
        history.selectExpr("uid", "item", points)
        .withColumn("part", salt(hot_keys, "item"))
        .repartition(tasks, *group_keys)
        .groupBy(*group_keys)
        .agg(F.expr("collect_list(struct(item, points)) AS shelf"))
        .select("uid", "shelf.item", "shelf.points")
    )


def _collect_candidate_items(
    depths: DataFrame, rankings: DataFrame, tasks: int
) -> DataFrame:
    """Return each reader's rankings up to ``depth`` as paginated ``item`` and ``points`` arrays."""
    page_key = ["circle", "page"]
    last_page = f"(depth - 1) div {_RANKS_PER_PAGE}"
    reader_pages = depths.withColumn(
        "page", F.expr(f"explode(sequence(0, {last_page}))")
    )
    # Separate arrays are much smaller than an array of structs. With no nulls, they stay aligned.
    fields = {"line": "int(rank)", "item": "item", "points": "int(points)"}
    ranking_pages = (
        rankings.groupBy("circle", F.expr(f"(rank - 1) div {_RANKS_PER_PAGE} AS page"))
        .agg(
            *(
                F.expr(f"collect_list({value}) AS {name}")
                for name, value in fields.items()
            )
        )
        .withColumn("lines", F.sort_array(F.arrays_zip(*fields)))
        .select(*page_key, "lines.item", "lines.points")
    )
    slice_length = f"int(depth - page * {_RANKS_PER_PAGE})"
    candidates = join_skewed(
        reader_pages,
        ranking_pages,
        page_key,
        hot=detect_hot_keys(reader_pages, page_key),
        by="uid",
        tasks=tasks,
    )
    return candidates.selectExpr(
        "uid",
        f"circle = '{GLOBAL_COHORT}' AS general",
        *(f"slice({name}, 1, {slice_length}) AS {name}" for name in ("item", "points")),
    )


def _with_global_cohort(members: DataFrame) -> DataFrame:
    return members.unionByName(
        members.withColumn("circle", F.lit(GLOBAL_COHORT)).distinct()
    )
