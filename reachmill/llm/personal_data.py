"""Detect personal data (PII) with weak supervision, using only DataFrame operations.

Permissive patterns generate candidate spans, and regex, gazetteer and context labeling functions
vote on each (``span_kinds``). EM estimates each function's reliability from the votes, and its
labels train the final classifier (``weak_labels``). *Base* spans (email addresses and valid IP
addresses, card numbers and international phone numbers) are reported regardless of its prediction.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmill.llm.corpus import doc_id, row_number, text_or_empty
from reachmill.llm.span_kinds import (
    GIVEN_NAMES,
    SPAN_KINDS,
    SURNAMES,
    SpanKind,
    digit_count,
    labeling_functions,
    passes_check,
    span_features,
)
from reachmill.llm.weak_labels import classify
from reachmill.sources.workspace import materialize

BASE_KINDS = [kind.name for kind in SPAN_KINDS if kind.base]
_CONTEXT_CHARS = 32
_MIN_CARD_DIGITS = 13


def find_personal_data(
    docs: DataFrame, threshold: float = 0.75, common_words: Iterable[str] = ()
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` per row, including duplicates and null ids.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``base`` and the
    classifier's ``probability``. Base spans are each kind's leftmost non-overlapping matches that
    pass validation. Other spans are included if their probability is at least ``threshold`` and
    they overlap no base span; those that failed validation get a kind such as ``card_like``.
    Spans are sorted by kind (base kinds first), then start. Empty text has no spans, and empty
    input returns an empty DataFrame. ``common_words`` must be lowercase and is used to distinguish
    names from capitalised common words.
    """
    matches = materialize(_extract_matches(docs))
    vote_columns = labeling_functions()
    flagged = _flag_common_words(_build_candidates(matches), common_words)
    with_votes = flagged.withColumns(vote_columns | {"features": span_features()})
    candidates = materialize(with_votes.drop("span", "left", "right", "ordinary"))

    kind_order = [kind.name for kind in SPAN_KINDS] + [
        f"{name}_like" for name in BASE_KINDS
    ]
    failed_validation = F.col("kind").isin(BASE_KINDS) & ~F.col("base")
    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    kind_rank = F.array_position(F.lit(kind_order), F.col("kind"))
    sorted_spans = F.sort_array(F.collect_list(F.struct(kind_rank, span)))
    spans_by_row = (
        classify(candidates, ["row", "kind", "start"], list(vote_columns))
        .withColumn("covered", _overlaps_base_span())
        .where(F.col("base") | (F.col("probability") >= threshold) & ~F.col("covered"))
        .withColumn(
            "kind", F.concat("kind", F.when(failed_validation, "_like").otherwise(""))
        )
        .groupBy("row")
        .agg(sorted_spans["span"].alias("spans"))
    )
    docs_with_spans = matches.select("row", "doc_id").join(spans_by_row, "row", "left")
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract each row's regex matches for all kinds, with context and preceding gap length."""
    hint_columns = {kind.hint: f"hint_{kind.name}" for kind in SPAN_KINDS}
    text = F.col("text")

    def extract_spans(kind: SpanKind) -> Column:
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        return F.when(F.col(hint_columns[kind.hint]), matches).otherwise(F.array())

    def with_context(kind: SpanKind) -> Column:
        gaps = F.col(f"gaps_{kind.name}")
        return F.transform(
            f"spans_{kind.name}",
            lambda span, index: F.struct(
                F.lit(kind.name).alias("kind"),
                index.alias("place"),
                span.alias("span"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("left"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("right"),
            ),
        )

    def extract_gaps(kind: SpanKind) -> Column:
        return F.when(F.size(f"spans_{kind.name}") > 0, F.split(text, kind.pattern))

    return (
        docs.select(row_number(), doc_id(), text_or_empty())
        .withColumns({name: text.rlike(hint) for hint, name in hint_columns.items()})
        .withColumns({f"spans_{kind.name}": extract_spans(kind) for kind in SPAN_KINDS})
        .withColumns({f"gaps_{kind.name}": extract_gaps(kind) for kind in SPAN_KINDS})
        .select(
            "row", "doc_id", F.concat(*map(with_context, SPAN_KINDS)).alias("matches")
        )
    )


def _build_candidates(matches: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("span")).over(running_window)
    is_base = F.col("kind").isin(BASE_KINDS) & F.coalesce(passes_check(), F.lit(True))
    return (
        matches.select("row", F.inline("matches"))
        .withColumns({"start": end - F.length("span"), "end": end, "base": is_base})
        .where(
            (F.col("kind") != "card") | (digit_count(F.col("span")) >= _MIN_CARD_DIGITS)
        )
        .drop("place", "gap")
    )


def _flag_common_words(candidates: DataFrame, common_words: Iterable[str]) -> DataFrame:
    """Flag the common words of each name candidate in the ``ordinary`` column.

    The first word of a three-word name is trimmed if it is common and the second word is not.
    """
    words = " ".join(
        sorted(set(common_words) - {*GIVEN_NAMES.split(), *SURNAMES.split()})
    )
    lexicon = candidates.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(words), " ")), F.lit("1")
    )
    name_words = F.when(F.col("kind") == "name", F.split(F.lower("span"), " "))
    flagged, flags = candidates, []
    for index in range(3):
        word_col = f"word_{index}"
        flag_col = f"mark_{index}"
        flagged = flagged.withColumn(word_col, F.get(name_words, index))
        flagged = flagged.join(lexicon.toDF(word_col, flag_col), word_col, "left")
        flags.append(F.when(F.isnotnull(word_col), F.coalesce(flag_col, F.lit("0"))))
    common_word_mask = F.concat_ws("", *flags)
    should_trim = common_word_mask.rlike("^10.")
    trim_length = F.when(should_trim, F.instr("span", " ")).otherwise(0)
    updates = {
        "span": F.substr("span", trim_length + 1),
        "left": F.concat("left", F.left("span", trim_length)),
        "start": F.col("start") + trim_length,
        "ordinary": F.substr(common_word_mask, should_trim.cast("int") + 1),
    }
    return flagged.withColumns(updates).select(*candidates.columns, "ordinary")


def _overlaps_base_span() -> Column:
    """Check whether a span overlaps a base span, using a running min and max, not a self-join."""
    asc_window, desc_window = (
        Window.partitionBy("row").orderBy(direction("start"))
        for direction in (F.asc, F.desc)
    )
    last_end = F.max(F.when(F.col("base"), F.col("end"))).over(asc_window)
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(desc_window)
    return F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
