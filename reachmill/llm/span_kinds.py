"""PII span types, their candidate extraction patterns, and the labeling functions that vote on them.

Patterns use Java regex syntax. They use possessive quantifiers and match only at the start of a
run of characters, which avoids quadratic backtracking and stack overflows on long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common lowercase values for each entity type.
GIVEN_NAMES = (
    "alice anna carlos david elizabeth emma fatima hans james jane jean john jose juan julia "
    "laura maria marie mary michael mohammed paul peter pierre priya robert sarah thomas william"
)
SURNAMES = (
    "brown chen davis doe dubois garcia gonzalez johnson jones khan kumar lopez martin miller "
    "müller patel rodriguez schmidt schneider sharma singh smith taylor wang williams wilson"
)
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square street way"
)
TOP_LEVEL_DOMAINS = "com de edu es fr gov in info io net org uk"
INSTITUTION_WORDS = (
    "commons company corporation foundation general institute international license national "
    "public reserved rights software states united university version"
)
# Prefixes of the major card networks, and the most common country calling codes.
CARD_NETWORKS = "3[47]|4|5[1-5]|6011"
CALLING_CODES = "1|7|3[1-49]|4[1-9]|5[25]|61|8[126]|91"
# Context words indicating that the following number is not PII.
NON_PII_CUES = "build commit doi invoice isbn order release serial sku token version"


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one PII type.

    ``pattern`` extracts candidate spans from texts that match the cheaper ``hint`` prefilter.
    A match of a ``base`` kind that passes ``check`` is always reported. The other fields configure
    the labeling functions: regexes over the lowercased span, and context words that may precede it.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    base: bool = False
    check: Callable[[Column], Column] | None = None
    usual_shape: str | None = None
    known_start: str | None = None
    known_end: str | None = None


def _any_word_pattern(words: str) -> str:
    return rf"\b(?:{'|'.join(words.split())})\b"


def _spelled_symbol_pattern(symbol: str) -> str:
    return rf"(?: ?[\[(]{symbol}[\])] ?| {symbol} )"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def digit_count(span: Column) -> Column:
    return F.length(_extract_digits(span))


def _is_ipv4_address(span: Column) -> Column:
    octet_pattern = r"^0*(25[0-5]|(2[0-4]|1?\d)?\d)$"
    return F.forall(F.split(span, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(span: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(span), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return digit_count(span).between(16, 19) & passes_luhn


_WORD_START = r"(?=\p{Lu})(?<!\p{L})"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_SALUTATIONS = "ask call contact dear dr hello hi mr mrs ms prof"
_PHONE_CUES = "call cell fax mobile phone tel telephone"

SPAN_KINDS = [
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact email mail write",
        base=True,
        usual_shape=r"^[a-z][^@]*@.*\.[a-z]{2,}$",
        known_end=_any_word_pattern(TOP_LEVEL_DOMAINS),
    ),
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        cues="address client host ip login server",
        base=True,
        check=_is_ipv4_address,
        usual_shape=r"^[1-9]\d{1,2}(\.\d{1,3}){3}$",
    ),
    SpanKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        cues="amex card credit debit mastercard visa",
        base=True,
        check=_is_card_number,
        usual_shape=r"^\d{4}([ -])(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$",
        known_start=CARD_NETWORKS,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        base=True,
        check=lambda span: digit_count(span).between(8, 15),
        usual_shape=r"^\+\d{1,3}[ .-]\(?\d{1,4}\)?[ .-]\d",
        known_start=rf"\+({CALLING_CODES})",
    ),
    SpanKind(
        "local_phone",
        r"(?:(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]|(?<!\d)\d{5}[ -]?\d)\d{4}(?!\d)",
        hint="[0-9]",
        cues=_PHONE_CUES,
        usual_shape=r"^(\(\d{3}\) ?|\d{3}-)\d{3}-",
    ),
    SpanKind(
        "national_id",
        r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
        hint="[0-9]",
        cues="id security ssn",
        check=lambda span: ~span.rlike("^(000|666|9)|-00-|-0000"),
    ),
    SpanKind(
        "street_address",
        rf"(?<!\d)\d{{1,5}}+(?: {_CAPITALISED}){{2,4}}",
        hint="[0-9]",
        cues="address deliver live lives ship",
        known_end=_any_word_pattern(STREET_WORDS),
    ),
    SpanKind(
        "spelled_email",
        rf"(?<![\w.])[\w.]++{_spelled_symbol_pattern('at')}[\w-]++(?:{_spelled_symbol_pattern('dot')}[\w-]++)++",
        hint=r"dot[ \])]",
        cues="contact email mail write",
        known_end=_any_word_pattern(TOP_LEVEL_DOMAINS),
    ),
    SpanKind(
        "name",
        rf"{_WORD_START}(?!(?i){_any_word_pattern(_SALUTATIONS)}){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
        hint=r"\p{Ll} \p{Lu}",
        cues=f"{_SALUTATIONS} name patient regards signed sincerely",
        known_start=_any_word_pattern(GIVEN_NAMES),
        known_end=_any_word_pattern(SURNAMES),
    ),
]


def passes_check() -> Column:
    """Return whether ``span`` passes the check for its ``kind``, or null if the kind has none."""
    return _dispatch_by_kind(lambda kind: kind.check and kind.check(F.col("span")))


def labeling_functions() -> dict[str, Column]:
    """Return a vote expression per labeling function: 1 (PII), -1 (not PII) or 0 (abstain).

    Votes use a candidate's ``span``, ``kind``, and ``left`` and ``right`` context. ``ordinary``
    holds one flag per word of a name: 1 for a common word and 0 otherwise.
    """
    span, left = F.lower("span"), F.lower("left")

    def matches(get_pattern: Callable[[SpanKind], str | None]) -> Column:
        return _dispatch_by_kind(
            lambda kind: get_pattern(kind) and span.rlike(get_pattern(kind))
        )

    is_dummy = _extract_digits(span).rlike(r"(\d)\1{7}|123456789") | span.rlike(
        r"^(\p{L}+) \1( |$)"
    )
    is_embedded = left.rlike(r"[\p{L}\d]\z") | F.col("right").rlike(r"^[\p{L}\d]")
    has_non_pii_cue = left.rlike(
        _any_word_pattern(NON_PII_CUES) + r"\W*((no|number)\W*)?\z"
    )
    has_pii_cue = _dispatch_by_kind(
        lambda kind: left.rlike(_any_word_pattern(kind.cues))
    )
    all_common_words = F.col("ordinary").rlike("^1+$")
    return {
        "regex_check": _vote(passes_check(), ~passes_check()),
        "regex_shape": _vote(
            matches(lambda kind: kind.usual_shape) & ~is_dummy, is_dummy
        ),
        "gazetteer_start": _vote(
            matches(lambda k: k.known_start and f"^(?:{k.known_start})")
        ),
        "gazetteer_end": _vote(
            matches(lambda kind: kind.known_end and f"{kind.known_end}$"),
            span.rlike(_any_word_pattern(INSTITUTION_WORDS)),
        ),
        "gazetteer_common": -_vote(all_common_words),
        "context_cue": _vote(has_pii_cue & ~all_common_words),
        "context_against": -_vote(is_embedded | has_non_pii_cue),
    }


def span_features() -> Column:
    """Return a candidate's hashed lexical and context features for the classifier.

    Common words appear in any context, so each hash includes ``ordinary`` to keep them from
    turning a context into negative evidence for real names.
    """
    span, left = F.lower("span"), F.lower("left")
    shape = F.regexp_replace(F.regexp_replace(span, r"\p{L}+", "a"), "[0-9]", "9")
    features = [
        F.regexp_extract(span, r"^\P{Z}+", 0),
        F.substring_index(span, " ", -1),
        shape,
        F.regexp_extract(left, r"\p{L}*\P{L}*\z", 0),
        F.regexp_extract(left, r"(\p{L}++\P{L}*+){0,2}\z", 0),
        F.regexp_extract(F.lower("right"), r"^\P{L}*\p{L}*", 0),
    ]
    indexed = enumerate(features)
    return F.array(
        *(F.xxhash64("kind", "ordinary", F.lit(i), feature) for i, feature in indexed)
    )


def _dispatch_by_kind(build_condition: Callable[[SpanKind], Column | None]) -> Column:
    conditions = {kind.name: build_condition(kind) for kind in SPAN_KINDS}
    cases = (
        F.when(F.col("kind") == name, cond)
        for name, cond in conditions.items()
        if cond is not None
    )
    return F.coalesce(*cases)


def _vote(positive: Column, negative: Column | bool = False) -> Column:
    return F.when(positive, 1).when(F.lit(negative), -1).otherwise(0)
