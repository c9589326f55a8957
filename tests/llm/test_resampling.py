import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.llm import queries
from reachmill.llm.ranking import with_rank
from reachmill.llm.resampling import (
    HashedNgrams,
    sample_by_weight,
    compute_importance_weights,
    keep_sampled,
)
from tests.llm.corpora import column, documents, generate_text
from tests.support import sort_rows, rows

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def brute_force_resample(
    records, targets, max_n=2, num_buckets=10_000, percent=25, min_words=20, seed=7
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(words):
        ngrams = (
            words[i : i + n]
            for n in range(1, max_n + 1)
            for i in range(len(words) - n + 1)
        )
        return [crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    doc_features = [hash_ngrams(tokenize(text)) for _, text in records]
    corpus_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(tokenize(text))
    )
    corpus_total = float(corpus_counts.total() + num_buckets)
    target_total = float(target_counts.total() + num_buckets)
    ratios = {
        b: (target_counts[b] + 1)
        * corpus_total
        / ((corpus_counts[b] + 1) * target_total)
        for b in corpus_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(value)) for bucket, value in ratios.items()
    }

    result, eligible = [], []
    for (doc_id, text), features in zip(records, doc_features):
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        hash_key = f"{seed}:{'' if doc_id is None else doc_id}"
        hash_value = int(sha256(hash_key.encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        result.append([doc_id, len(features), weight, weight + gumbel_noise, None])
        if len(tokenize(text)) >= min_words:
            eligible.append(result[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sort_rows(result)


def test_corpus_sample_matches_brute_force(spark, sample):
    texts = column(sample, "documents", "text")
    targets = column(sample, "benchmark", "text", "item_id").values()
    result = queries.benchmark_like_sample(spark, sample)
    assert result.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert rows(result) == brute_force_resample(list(texts.items()), targets)


@pytest.mark.parametrize(
    "features, targets",
    [
        (HashedNgrams(), [generate_text(1, 50), None, "", "ÜNÏ one"]),
        (HashedNgrams(3, 70_000), []),
    ],
)
def test_edge_case_rows_match_brute_force(spark, records, docs, features, targets):
    weights = compute_importance_weights(
        docs, documents(spark, enumerate(targets)), features
    )
    expected = brute_force_resample(
        records, targets, features.longest, features.buckets, 80, 1
    )
    assert (
        rows(
            sample_by_weight(weights, percent=80, min_words=1, seed=7), *RESULT_COLUMNS
        )
        == expected
    )


def test_breaks_score_ties_by_smallest_id(spark):
    records = [(doc_id, "one two") for doc_id in range(3_000)]
    docs = documents(spark, records)
    actual = rows(
        sample_by_weight(compute_importance_weights(docs, docs), 50, 2, seed=7),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force_resample(
        records, ["one two"] * 3_000, percent=50, min_words=2
    )
    assert len({score for *_, score, rank in actual if rank}) < 1_400


def test_sampling_favours_target_distribution_and_preserves_columns(spark):
    def build_text(seed: int, is_target: bool) -> str:
        return generate_text(seed, 40, "ab cd ef" if is_target else "uv wx yz")

    docs = documents(spark, [(n, build_text(n, n % 5 == 0)) for n in range(500)])
    target_df = documents(spark, [(n, build_text(-n, True)) for n in range(300)])
    sampled_df = keep_sampled(
        docs, sample_by_weight(compute_importance_weights(docs, target_df), percent=10)
    )
    ids = [doc_id for (doc_id,) in rows(sampled_df, "doc_id")]
    assert sampled_df.columns == docs.columns
    assert len(ids) == 50 and sum(doc_id % 5 == 0 for doc_id in ids) >= 45


def test_tied_rows_are_ranked_across_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 8)
    values = spark.range(0, 4_000, numPartitions=3).selectExpr(
        "least(id % 100, 5) AS value"
    )
    ranked_df, count = with_rank(values, F.desc("value"))
    expected = sorted((value for (value,) in values.collect()), reverse=True)
    assert count == 4_000 and rows(ranked_df, "rank", "value") == list(
        enumerate(expected, 1)
    )
    assert len(ranked_df.inputFiles()) == 8


def test_rejects_invalid_settings(spark):
    docs = documents(spark, [])
    with pytest.raises(SettingsError, match="buckets"):
        compute_importance_weights(docs, docs, HashedNgrams(buckets=0))
    with pytest.raises(SettingsError, match="percent"):
        sample_by_weight(docs, percent=101)
