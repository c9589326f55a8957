"""Format conversations as training windows under a token budget, using only DataFrame operations.

Each turn is serialized as ``<turn>role<text>text</turn>`` plus a newline. Prefix sums of token
counts determine window boundaries, which always fall between turns. Every window starts with the
conversation's leading system turn, if any, and repeats a limited history. The loss mask covers
assistant text only in new turns, so each response is a training target exactly once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.llm.corpus import text_or_empty
from reachmill.llm.prefix_sums import with_prefix_sum
from reachmill.llm.ranking import with_rank
from reachmill.operators.joins import join_skewed
from reachmill.operators.rows import union_by_name
from reachmill.sources.workspace import materialize

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
# Matches after the "<" of a control tag, including a tag that is already escaped.
_CONTROL_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_MARKER_TOKENS = 10
_TURN_ORDER = ("turn", "role", "text", "tokens")

# Long conversations are sliced by turn for prefix sums, and segmented by token for windowing.
_TURNS_PER_SLICE = 1_024
_BUDGETS_PER_SEGMENT = 16


def escape(text: Column) -> Column:
    """Escape control tags with a backslash, leaving all other text unchanged."""
    return F.regexp_replace(text, f"<{_CONTROL_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_CONTROL_TAG_LOOKAHEAD}", "<")


def estimate_tokens(text: Column) -> Column:
    """Estimate the byte-level BPE token count, erring high even for rare words and non-Latin text.

    Spaces and the letters a-z count as half a token; every other byte counts as one.
    """
    other_bytes = F.octet_length(F.regexp_replace(text, "[a-z ]+", ""))
    return F.ceil((F.octet_length(text).cast("long") + other_bytes) / 2)


def build_chat_windows(
    turns: DataFrame,
    budget: int = 1_024,
    history: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    The output columns are ``conv_id``, ``first_token`` (offset of the first new turn in the
    conversation), ``text``, ``n_tokens``, ``repeated_turns`` (number of leading turns repeated
    from earlier windows), ``loss_spans`` (code point offsets, end exclusive) and ``spread``
    (whether the conversation was too long for one task). Pass ``tokens`` to use exact per-turn
    counts instead of ``estimate_tokens``. Windows are packed greedily, but a new one always starts
    at the first turn after every ``16 * budget`` tokens, so segments can be split independently.

    A window repeats at most ``history`` tokens in addition to the system turn. Turns are never
    split, so a window exceeds the budget only if a single turn plus the system turn does. A null
    role or text is treated as empty, null ids form one conversation, and null turn numbers sort
    last. Rows sharing a turn number are all kept, ordered by role and text. Empty input produces
    empty output.
    """
    if not 0 <= history < budget:
        raise SettingsError("the history must be smaller than the budget")
    role = F.coalesce("role", F.lit("")).alias("role")
    estimate = _MARKER_TOKENS + estimate_tokens(F.concat(role, text_or_empty()))
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        role,
        text_or_empty(),
        F.greatest(estimate if tokens is None else tokens, F.lit(1))
        .cast("long")
        .alias("tokens"),
    )

    def build_windows(is_distributed: bool, df: DataFrame) -> DataFrame:
        spans = _compute_window_spans(
            _build_segments(df, budget, history), budget, history
        )
        return _render_windows(spans).withColumn("spread", F.lit(is_distributed))

    return union_by_name(
        map(build_windows, (False, True), _with_token_sums(normalized_turns))
    )


def parse_chat_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's ``text`` into ``new_turns`` and extract ``targets`` by the loss mask."""

    def parse_turn(serialized: Column) -> Column:
        role, rest = (
            F.split_part(serialized, F.lit(_BODY), F.lit(part)) for part in (1, 2)
        )
        text = F.substring_index(rest, _CLOSE, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(F.col("text").substr(span.start + 1, span.end - span.start))

    new_turns = F.filter(
        F.split("text", _OPEN), lambda _, index: index > F.col("repeated_turns")
    )
    return windows.withColumns(
        {
            "new_turns": F.transform(new_turns, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to validate windows against the source.

    Unlike formatting, hashing needs the whole conversation in one task. Conversations already in
    a single partition are aggregated separately to avoid another shuffle.
    """
    return union_by_name(
        _aggregate_digests(windows.where(predicate))
        for predicate in ("NOT spread", "spread")
    )


def _aggregate_digests(windows: DataFrame) -> DataFrame:
    lines = (
        r"array_join(transform(new_turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    part = F.expr(
        f"struct(first_token, {lines} AS turns, array_join(targets, '') AS loss)"
    )
    return (
        parse_chat_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
            "CAST(length(array_join(parts.loss, '')) AS bigint) AS loss_chars",
            "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def _with_token_sums(turns: DataFrame) -> list[DataFrame]:
    """Add ``before`` and ``total`` token counts, returning long conversations separately.

    A conversation that fits in one slice is shuffled once, and later steps reuse that
    partitioning. Only longer conversations incur the cost of being distributed across tasks.
    """
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    turn_counts = keyed.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.where(F.col("count") > _TURNS_PER_SLICE)
    )
    if long_conversations.isEmpty():
        return [_with_unsliced_token_sums(turns)]
    short_conv_turns = join_skewed(
        keyed, long_conversations, "conversation", "left_anti"
    )
    long_conv_turns = join_skewed(
        keyed, long_conversations, "conversation", "left_semi"
    )
    # Slice by rank, since turn numbers may be null or duplicated.
    ranked, _ = with_rank(
        materialize(long_conv_turns), *map(F.asc_nulls_last, ("conv_id", *_TURN_ORDER))
    )
    slice_id = F.expr(f"rank DIV {_TURNS_PER_SLICE}")
    sliced = with_prefix_sum(
        ranked, ["conversation"], slice_id, ["rank"], F.col("tokens")
    )
    return [_with_unsliced_token_sums(short_conv_turns), sliced]


def _with_unsliced_token_sums(turns: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, _TURN_ORDER)
    )
    running_total, total = (
        F.sum("tokens").over(window_spec.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    return turns.withColumns(
        {"before": running_total - F.col("tokens"), "total": total}
    )


def _build_segments(turns_with_sums: DataFrame, budget: int, history: int) -> DataFrame:
    """Group turns by the segment they start in, prepending the system turn and history."""
    segment_size = _BUDGETS_PER_SEGMENT * budget
    is_pinned = "before = 0 AND role = 'system'"
    needed_until = f"IF({is_pinned}, total - 1, before + {history})"
    segment_ids = f"explode(sequence(before DIV {segment_size}, {needed_until} DIV {segment_size}))"
    turn = F.struct(
        "before",
        "tokens",
        F.expr(f"{is_pinned} AS pinned"),
        F.expr(f"segment = before DIV {segment_size} AS own"),
        escape(F.col("role")).alias("role"),
        escape(F.col("text")).alias("text"),
    )
    return (
        turns_with_sums.withColumn("segment", F.expr(segment_ids))
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.expr(f"sum(IF({is_pinned}, tokens, 0)) AS system_tokens"),
            F.expr("max(before + tokens) AS last_token"),
        )
    )


def _compute_window_spans(segments: DataFrame, budget: int, history: int) -> DataFrame:
    """Greedily pack new turns into windows, reserving tokens for the system turn and history."""
    last_start = "try_element_at(starts, -1)"
    capacity = f"IF({last_start} = 0, {budget}, {budget - history} - system_tokens)"
    fits = f"t.before + t.tokens - {last_start} <= {capacity} OR {last_start} = 0 AND t.before = system_tokens"
    starts = f"""aggregate(
        filter(turns, t -> t.own),
        CAST(array() AS array<bigint>),
        (starts, t) -> IF({fits}, starts, array_append(starts, t.before)))"""
    end = "coalesce(get(starts, i + 1), last_token)"
    history_start = (
        f"least(s, greatest(s - {history}, {end} - {budget} + system_tokens))"
    )
    window_turns = f"filter(turns, t -> t.pinned OR t.before >= {history_start} AND t.before < {end})"
    span = f"explode(transform(starts, (s, i) -> struct(s AS first_token, {window_turns} AS shown)))"
    spans = segments.withColumn("starts", F.expr(starts)).withColumn(
        "span", F.expr(span)
    )
    return spans.select("conv_id", "span.*")


def _render_windows(spans: DataFrame) -> DataFrame:
    start = f"done.chars + length(t.role) + {len(_OPEN + _BODY)}"
    end = f"{start} + length(t.text)"
    is_target = "t.role = 'assistant' AND t.before >= first_token"
    with_target = f"array_append(done.spans, struct({start} AS start, {end} AS end))"
    loss_spans = f"""aggregate(
        shown,
        struct(0 AS chars, CAST(array() AS array<struct<start int, end int>>) AS spans),
        (done, t) -> struct(
            {end} + {len(_CLOSE)} AS chars,
            IF({is_target}, {with_target}, done.spans) AS spans),
        done -> done.spans)"""
    serialized_turn = f"concat('{_OPEN}', t.role, '{_BODY}', t.text, '{_CLOSE}')"
    return spans.selectExpr(
        "conv_id",
        "first_token",
        f"array_join(transform(shown, t -> {serialized_turn}), '') AS text",
        "aggregate(shown, 0L, (sum, t) -> sum + t.tokens) AS n_tokens",
        "size(filter(shown, t -> t.before < first_token)) AS repeated_turns",
        f"{loss_spans} AS loss_spans",
    )
