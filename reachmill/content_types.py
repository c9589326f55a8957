"""The platform's content type definitions. Adding a type only requires a new entry."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class NativeTable:
    """A content type's table in its source system, with a mapping for differing column names."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ContentType:
    """Mapping from a content type to the common catalog schema.

    Attributes:
        code: The ``content_type`` value in the item and term tables.
        label: The ``type`` value in the catalog.
        service: Name of the campaign service that promotes this type.
        activity_type: The ``activity_service_type_id`` value in the page views.
        category_kind: Lookup kind used to resolve ``category_id`` to a name.
        category_constant: Fixed category for all items of this type. If neither this nor
            ``category_kind`` is set, the item's ``category_text`` is used.
        has_description: Whether the catalog shows an excerpt from the start of the item's body.
        positive_ids_only: Whether to exclude IDs of 0 and below as placeholders.
        unnamed_specialities: Fallback value when an item's linked specialities all lack a name.
        items: Source table from which ``content_source_import`` ingests items.
        specialities: Source table from which it ingests item-to-speciality links.
    """

    code: int
    label: str
    service: str
    activity_type: int
    category_kind: str | None = None
    category_constant: str | None = None
    has_description: bool = False
    positive_ids_only: bool = False
    unnamed_specialities: str | None = None
    items: NativeTable | None = None
    specialities: NativeTable | None = None


# Articles, videos and sessions come from the editorial system and share its conventions.
_EDITORIAL_DEFAULTS = {"positive_ids_only": True, "unnamed_specialities": ""}

# The seven content types in the standard catalog.
STANDARD_TYPES = (
    ContentType(
        1,
        "MedWiki",
        "MedWiki",
        2,
        "article_categories",
        has_description=True,
        **_EDITORIAL_DEFAULTS
    ),
    ContentType(
        2,
        "Clinical_Video",
        "Clinical Videos",
        11,
        "video_categories",
        **_EDITORIAL_DEFAULTS
    ),
    ContentType(
        3, "Digital CME", "Digital CME", 3, "session_categories", **_EDITORIAL_DEFAULTS
    ),
    ContentType(4, "Grand Round", "Grand Rounds", 6),
    ContentType(5, "SPQs", "SPQs", 7),
    ContentType(6, "E-Pub", "E-Paper", 13),
    ContentType(7, "Training", "Training", 15, category_constant="none"),
)

# Podcasts can be viewed and promoted, but are not part of the standard catalog.
PODCAST = ContentType(8, "Podcast", "Podcasts", 17, has_description=True)
