"""Exact deduplication with separate handling of heavy hitters, using only DataFrame operations.

Texts are duplicates if they are identical after lowercasing A-Z, and are compared by SHA-256.
Misra-Gries summaries find candidate frequent digests, and an exact aggregation verifies them and
selects the id to keep. That small table is broadcast, so the largest groups are resolved without
a shuffle. Only the remaining digests are shuffled, and none is frequent enough to cause skew.

Each group keeps its largest ``doc_id``; null ids rank lowest. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.llm.corpus import (
    wrap_rows,
    doc_id,
    identity,
    filter_and_deduplicate,
    lower_ascii,
    text_or_empty,
)
from reachmill.operators.joins import join_skewed
from reachmill.sources.workspace import materialize

# Number of buckets for merging per-task summaries, so that no single task merges them all.
_LANES = 64


def find_exact_duplicates(docs: DataFrame, counters: int = 4_096) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Every copy of a repeated row counts toward ``group_size`` and gets the same ``kept`` flag.
    ``counters`` sets the summary size and the maximum number of broadcast rows. It determines
    whether a group is broadcast or shuffled, but never affects the result.
    """
    digests = materialize(docs.select(doc_id(), _text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    infrequent = digests.join(heavy_hitters, "text_sha256", "left_anti")
    broadcast_joined = digests.join(heavy_hitters, "text_sha256")
    shuffle_joined = join_skewed(
        infrequent, _aggregate_by_digest(infrequent), "text_sha256"
    )
    return broadcast_joined.unionByName(shuffle_joined).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = 4_096) -> DataFrame:
    """Return one row per distinct text with all its columns, even if the retained row is repeated.

    Duplicates of frequent texts are filtered within their partitions. For the rest, only the
    identity keys are joined back, so no text is shuffled as long as there are few duplicates.
    """
    # Ids may not be unique, so use the identity key instead, which sorts by id first.
    key_columns = identity().alias("doc_id"), _text_digest()
    digests = materialize(docs.select(*key_columns))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))

    def drop_frequent_duplicates(df: DataFrame) -> DataFrame:
        joined = df.join(heavy_hitters, "text_sha256", "left")
        return joined.where("group_size IS NULL OR doc_id <=> keep_id").select(
            *df.columns
        )

    candidates = drop_frequent_duplicates(digests)
    grouped = join_skewed(candidates, _aggregate_by_digest(candidates), "text_sha256")
    keep_flags = grouped.selectExpr("doc_id AS identity", "doc_id <=> keep_id AS stays")
    return filter_and_deduplicate(
        drop_frequent_duplicates(wrap_rows(docs, *key_columns)).select("row.*"),
        keep_flags,
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``group_size`` and ``keep_id`` for up to ``counters`` frequent digests.

    Spark's ``approx_top_k`` maintains a mergeable Misra-Gries summary (Anderson et al., 2017):
    when it is full, all counters are decremented and those reaching zero are evicted. It is
    guaranteed to find any digest that accounts for more than about 7 / ``counters`` of the rows.
    """
    summary = F.expr(f"approx_top_k(text_sha256, {counters}, {counters}) AS summary")
    candidates = (
        digests.withColumn("lane", F.spark_partition_id() % _LANES)
        .groupBy("lane")
        .agg(summary)
        .select(F.inline("summary"))
        .groupBy(F.col("item").alias("text_sha256"))
        .agg(F.sum("count").alias("estimate"))
        .where("estimate > 1")
        .orderBy(F.desc("estimate"), "text_sha256")
        .limit(counters)
    )
    # Materialize because summaries depend on row order and all consumers must see the same result.
    return materialize(
        _aggregate_by_digest(
            digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        )
    )


def _text_digest() -> Column:
    return F.sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
