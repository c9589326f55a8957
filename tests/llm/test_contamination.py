import re

import pytest

from reachmill.llm import queries
from reachmill.llm.contamination import drop_contaminated, find_contamination
from reachmill.operators.rows import create_small_dataframe
from reachmill.sqlspec import load_statement
from tests.llm.corpora import documents, generate_text
from tests.support import assert_matches_sql, sort_rows, rows

PASSAGE = generate_text(9, 30).split()
EDGE_CASE_ITEMS = [
    (1, generate_text(1, 20)),
    (1, generate_text(1, 20)),
    (20, generate_text(1, 13).replace(" ", ",\n").upper()),
    (3, None),
    (4, "?!"),
    (5, "ONE"),
    (6, "34 46"),
    (7, "Ünï"),
    (8, generate_text(2, 100)),
    (None, generate_text(3, 14)),
]


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS words"
    )


def reference_contamination(records, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(item_words[start : start + 13], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in records):
        hits, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hits.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]] - {None}
        yield doc_id, len(words), len(hits), sorted(matched_ids), bool(
            hits
        ) and 20 * len(hits) >= len(words)


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []], ids=["odd items", "no items"])
def test_hits_match_brute_force(spark, docs, records, items):
    actual_df = find_contamination(docs, benchmark(spark, items))
    assert rows(actual_df) == sort_rows(reference_contamination(records, items))


def test_drop_contaminated_preserves_clean_rows_and_schema(spark, docs, records):
    clean_df = drop_contaminated(docs, benchmark(spark, EDGE_CASE_ITEMS))
    assert clean_df.dtypes == docs.dtypes
    clean_ids = (
        (doc_id,)
        for doc_id, *_, flagged in reference_contamination(records, EDGE_CASE_ITEMS)
        if not flagged
    )
    assert rows(clean_df, "doc_id") == sort_rows(clean_ids)


def test_ngram_size_and_overlap_threshold_boundaries(spark):
    texts = [
        PASSAGE[:12],
        PASSAGE[17:],
        PASSAGE[:13] + ["x"] * 247,
        PASSAGE[:13] + ["x"] * 248,
        PASSAGE[::-1],
        PASSAGE[:14] + ["x"] + PASSAGE[15:] + PASSAGE,
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual_df = find_contamination(docs, benchmark(spark, [(1, " ".join(PASSAGE))]))
    assert rows(actual_df, "doc_id", "n_hit", "contaminated") == [
        (0, 0, False),
        (1, 13, True),
        (2, 13, True),
        (3, 13, False),
        (4, 0, False),
        (5, 59, True),
    ]


def test_lower_containment_tolerates_one_substitution_at_any_position(spark):
    def replace_words(*positions):
        return " ".join(
            "x" if i in positions else word for i, word in enumerate(PASSAGE[:13])
        )

    docs = documents(
        spark, [*((i, replace_words(i)) for i in range(13)), (13, replace_words(4, 8))]
    )
    actual_df = find_contamination(
        docs, benchmark(spark, [(1, replace_words())]), containment=0.6
    )
    assert rows(actual_df.where("contaminated"), "doc_id") == [(i,) for i in range(13)]


def test_job_matches_reference_sql(spark, sample):
    actual_df = queries.benchmark_contamination(spark, sample)
    assert_matches_sql(actual_df, sample, load_statement("benchmark_contamination"))
    assert not actual_df.where("contaminated").isEmpty()
