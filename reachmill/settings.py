"""Business rules for the monthly reports. The defaults reproduce the established figures."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from reachmill.content_types import PODCAST, STANDARD_TYPES, ContentType

# Campaign services whose content appears in the engagement reports.
SERVICES_IN_SCOPE = (
    "Training",
    "MedWiki",
    "E-Paper",
    "Clinical Videos",
    "Digital CME",
    "Grand Rounds",
    "SPQs",
)

# Catalog types that map to a different service name in the reports. No service is named
# "SPQS", so that entry excludes SPQs from the engagement reports.
TYPE_TO_SERVICE = {
    "E-Pub": "E-Paper",
    "Clinical_Video": "Clinical Videos",
    "SPQs": "SPQS",
    "Grand Round": "Grand Rounds",
}


@dataclass(frozen=True)
class Settings:
    """All configuration options that affect the monthly metrics.

    Attributes:
        utc_offset_minutes: local time minus UTC. Only link visits are stored in UTC.
        include_spqs: map SPQs to their actual service name so that they appear in reports.
        include_january: keep January sends in the year-to-date window of later months.
        literal_test_suffixes: match the test link suffixes ``_self`` and ``_ab`` literally. By
            default the underscore matches any character, so names like ``rehab`` also match.
        strict_transaction_lists: fail on a malformed transaction list instead of treating the
            whole string as a single ID.
        receipt_per_recipient: keep the best receipt per message and recipient. By default only
            one receipt, and therefore one recipient, is kept per message.
        report_channels: campaign channels included in the summary and the reports.
        summary_user_types: account types included in the click-rate summary.
        send_channels: channels available to a send plan, with the preferred channel first.
        services_in_scope: campaign services included in the engagement reports.
        type_to_service: service name per catalog type, where it differs from the type's label.
        content_types: content types included in the catalog.
    """

    utc_offset_minutes: int = 330
    include_spqs: bool = False
    include_january: bool = False
    literal_test_suffixes: bool = False
    strict_transaction_lists: bool = False
    receipt_per_recipient: bool = False
    report_channels: tuple[str, ...] = ("whatsapp", "sms")
    summary_user_types: tuple[str, ...] = ("doctor", "Medical Student")
    send_channels: tuple[str, ...] = ("whatsapp", "sms")
    services_in_scope: tuple[str, ...] = SERVICES_IN_SCOPE
    type_to_service: Mapping[str, str] = field(default_factory=TYPE_TO_SERVICE.copy)
    content_types: tuple[ContentType, ...] = STANDARD_TYPES

    @property
    def all_types(self) -> tuple[ContentType, ...]:
        """All content types that can be read or promoted: the catalog types plus podcasts."""
        return tuple(
            {entry.code: entry for entry in (PODCAST, *self.content_types)}.values()
        )

    @property
    def service_of_type(self) -> dict[str, str]:
        return {
            **self.type_to_service,
            **({"SPQs": "SPQs"} if self.include_spqs else {}),
        }


DEFAULTS = Settings()
