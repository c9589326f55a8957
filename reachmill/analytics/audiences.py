"""Campaign audience similarity and control group sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.ordered import running_sum
from reachmill.operators.similarity import find_similar_sets
from reachmill.period import MonthLike
from reachmill.plans.audience import load_audience
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize

# Number of leading bits of a user's 64-bit hash used to split a stratum into 1,024 buckets.
_SLICE_BITS = 10


def similar_campaign_audiences(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
    min_similarity: float = 0.5,
    min_users: int = 5,
) -> DataFrame:
    """Find pairs of campaigns with highly overlapping audiences, by Jaccard similarity.

    Reported values are exact and identical audiences are always found. The false negative rate is
    about 1 in 300 at a similarity of 0.6, higher below that and lower above.
    """
    sent = MonthPlan(spark, source, month, settings).sent_messages.where("uid != 0")
    pairs = find_similar_sets(sent, "campaign_id", "uid", min_similarity, min_users)
    return pairs.toDF("campaign_a", "campaign_b", "shared_users", "similarity")


def control_group_sample(
    spark: SparkSession,
    source: SourceLike,
    seed: int = 42,
    percent: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag an exact share of doctors and students as controls, stratified by speciality and state.

    The sample is reproducible because it depends only on the seed and the stratum's members.
    """
    users = load_audience(Sources.of(spark, source))
    eligible = users.where(F.col("usertype").isin(list(settings.summary_user_types)))
    return sample_control_group(eligible, seed, percent)


def sample_control_group(users: DataFrame, seed: int, percent: int) -> DataFrame:
    """Flag the users with the lowest seeded hashes per stratum; sample sizes round half up."""
    hashed_users = materialize(users.select("uid", "speciality", "state")).selectExpr(
        "*",
        "struct(speciality, state) AS stratum",
        f"xxhash64({seed}L, uid) AS lot",
        "1 AS one",
    )
    bucket = F.shiftright("lot", 64 - _SLICE_BITS)
    return running_sum(
        hashed_users, "stratum", ["lot", "uid"], bucket, "one"
    ).selectExpr(
        *("uid", "speciality", "state"),
        "sum_total AS stratum_size",
        f"sum_through <= (sum_total * {percent} + 50) div 100 AS in_control",
    )
