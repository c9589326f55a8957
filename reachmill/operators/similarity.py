"""Set similarity join that uses MinHash LSH to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.operators.ordered import running_sum
from reachmill.sources.workspace import materialize

# A pair with Jaccard similarity s collides in at least one band with probability of about
# 1 - (1 - s^3)^24: 99.7% at 0.6, 96% at 0.5 and 2% at 0.1.
NUM_BANDS = 24
HASHES_PER_BAND = 3


def find_similar_sets(
    df: DataFrame,
    set_id_col: str,
    member_col: str,
    threshold: float,
    min_size: int,
    crowd: int = 200,
) -> DataFrame:
    """Return pairs ``set_a < set_b`` with their exact ``shared`` count and Jaccard ``similarity``.

    Identical sets are deduplicated first, so they neither inflate buckets nor get missed. MinHash
    buckets generate the remaining candidate pairs, and only those are verified. Buckets with more
    than ``crowd`` sets are split without losing any matches. Sets are never collected into arrays,
    so a single set may be as large as the table.
    """
    members = materialize(
        df.selectExpr(f"{set_id_col} AS id", f"{member_col} AS member").distinct()
    )
    signatures = materialize(
        _compute_signatures(members).where(F.col("size") >= min_size)
    )
    dedup_keys = ["size", "digest_a", "digest_b"]
    canonical_sets = signatures.groupBy(*dedup_keys).agg(
        F.expr("min(id) AS leader"), F.expr("count(*) AS sets")
    )

    distinct_sets = signatures.join(
        canonical_sets.selectExpr("leader AS id"), "id", "left_semi"
    )
    entries = distinct_sets.selectExpr("explode(buckets) AS bucket", "id", "size")
    candidates = find_candidate_pairs(entries, members, threshold, crowd)
    similar_pairs = _compute_overlaps(candidates, members).where(
        F.col("similarity") >= threshold
    )
    identical_pairs = canonical_sets.where("sets > 1").selectExpr(
        "leader AS small", "leader AS large", "size AS shared", "1.0D AS similarity"
    )

    id_mapping = join_skewed(signatures, canonical_sets, dedup_keys)
    pairs = similar_pairs.unionByName(identical_pairs)
    for side in ("small", "large"):
        pairs = join_skewed(
            pairs, id_mapping.selectExpr(f"leader AS {side}", f"id AS {side}_id"), side
        )
    return pairs.where("small != large OR small_id < large_id").selectExpr(
        "least(small_id, large_id) AS set_a",
        "greatest(small_id, large_id) AS set_b",
        "shared",
        "similarity",
    )


def find_candidate_pairs(
    entries: DataFrame, members: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Return the (``small``, ``large``) pairs that share a bucket and could meet the threshold.

    Frequent members, such as staff who receive every campaign, inflate buckets. Those with more
    than ``crowd`` sets use prefix filtering (Xiao et al., 2008), with each set's members sorted by
    ascending frequency. The overlap of two sets is bounded by the suffix starting at their first
    shared member, so they are joined only on members with a long enough suffix. Frequent members
    sort last and therefore do not pair sets whose rare members differ.
    """
    hot_buckets = materialize(
        entries.groupBy("bucket").count().where(f"count > {crowd}").drop("count")
    )
    postings = join_skewed(entries, hot_buckets, "bucket", "left_anti").withColumn(
        "rest", F.col("size")
    )
    if not hot_buckets.isEmpty():
        hot_entries = join_skewed(entries, hot_buckets, "bucket", "left_semi")
        ranked = _rank_members_by_rarity(members, hot_entries.select("id").distinct())
        prefixes = join_skewed(ranked, hot_entries, "id").where(
            F.expr("rest / size") >= threshold
        )
        postings = postings.unionByName(
            prefixes.selectExpr(
                "xxhash64(bucket, member) AS bucket", "id", "size", "rest"
            )
        )

    small, large = (
        postings.selectExpr(
            "bucket", f"id AS {side}", f"size AS {side}_size", f"rest AS {side}_rest"
        )
        for side in ("small", "large")
    )
    # Prune before the join: the other set is at least as large, which bounds the similarity.
    pruned_small = small.where(
        F.expr("small_rest / (2 * small_size - small_rest)") >= threshold
    )
    max_overlap = "least(small_rest, large_rest)"
    return (
        join_skewed(pruned_small, large, "bucket")
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(
            F.expr(f"{max_overlap} / (small_size + large_size - {max_overlap})")
            >= threshold
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _rank_members_by_rarity(members: DataFrame, set_ids: DataFrame) -> DataFrame:
    """Rank the given sets' members rarest first; ``rest`` is each one's inclusive suffix length."""
    frequencies = members.groupBy("member").agg(F.expr("count(*) AS uses"))
    selected = join_skewed(members, set_ids, "id", "left_semi")
    with_frequency = materialize(
        join_skewed(
            selected,
            frequencies,
            "member",
            hot=detect_hot_keys(members, "member"),
            by="id",
        )
    )
    hashed = with_frequency.selectExpr("*", "hash(member) AS lot", "1 AS one")
    range_bucket = F.expr("struct(uses, shiftright(lot, 24))")
    ranked = running_sum(hashed, "id", ["uses", "lot", "member"], range_bucket, "one")
    return ranked.selectExpr("id", "member", "sum_total - sum_before AS rest")


def _compute_signatures(members: DataFrame) -> DataFrame:
    """Compute each set's size, a 128-bit digest of its members, and its LSH bucket per band."""

    def build_bucket_expr(band: int) -> str:
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        min_hashes = ", ".join(f"min(xxhash64({seed}, member))" for seed in seeds)
        return f"xxhash64({min_hashes})"

    return members.groupBy("id").agg(
        F.expr("count(*) AS size"),
        F.expr("bit_xor(xxhash64(-1, member)) AS digest_a"),
        F.expr("bit_xor(xxhash64(-2, member)) AS digest_b"),
        F.expr(
            f"array({', '.join(map(build_bucket_expr, range(NUM_BANDS)))}) AS buckets"
        ),
    )


def _compute_overlaps(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute overlap and similarity by looking up the smaller set's members in the larger set."""
    small_members = members.toDF("small", "member")
    probes = join_skewed(
        small_members,
        candidates,
        "small",
        hot=detect_hot_keys(small_members, "small"),
        by="member",
    )
    matches = join_skewed(
        probes, members.toDF("large", "member"), ["large", "member"], "left_semi"
    )
    return (
        matches.groupBy(*candidates.columns)
        .agg(F.expr("count(*) AS shared"))
        .withColumn("similarity", F.expr("shared / (small_size + large_size - shared)"))
        .select("small", "large", "shared", "similarity")
    )
