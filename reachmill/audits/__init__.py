"""Audit jobs that check source data quality and explain the reported metrics."""

from reachmill.audits.campaigns import (
    campaign_drop_reasons,
    campaign_families,
    late_click_restatement,
)
from reachmill.audits.contacts import contact_cap_breaches, unreachable_recipients
from reachmill.audits.stores import (
    broken_references,
    load_delays,
    store_reconciliation,
    user_type_conflicts,
)
from reachmill.audits.transactions import (
    transaction_list_check,
    unresolved_transactions,
)
from reachmill.audits.visits import (
    link_target_mismatches,
    link_visitor_mix,
    visit_bursts,
)

__all__ = [
    "broken_references",
    "campaign_drop_reasons",
    "campaign_families",
    "contact_cap_breaches",
    "late_click_restatement",
    "link_target_mismatches",
    "link_visitor_mix",
    "load_delays",
    "store_reconciliation",
    "transaction_list_check",
    "unreachable_recipients",
    "unresolved_transactions",
    "user_type_conflicts",
    "visit_bursts",
]
