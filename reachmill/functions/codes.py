"""Platform code mappings and the column expressions that apply them."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName, as_column

# Delivery receipt status codes.
SENT, DELIVERED, REJECTED, SEEN = 1, 2, 3, 4
DELIVERY_STATUSES = {
    SENT: "Sent",
    DELIVERED: "Delivered",
    REJECTED: "Rejected",
    SEEN: "Seen",
}

# Statuses ranked by delivery progress; any other status has priority 0.
STATUS_PRIORITY = {"Seen": 4, "Delivered": 3, "Sent": 2, "Rejected": 1}

# User onboarding statuses in the CRM.
CRM_STATUSES = {
    0: "New / Pending",
    1: "Assigned",
    2: "in-Progress",
    3: "Onboarded",
    4: "Approved",
    5: "Disapproved",
}


def translate(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``value`` in ``mapping``, returning null if the key is missing."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(map_col, value)


def decode(code: ColumnOrName, labels: Mapping) -> Column:
    """Map a code to its label, falling back to the code cast to a string."""
    code = as_column(code)
    return F.coalesce(translate(code, labels), code.cast("string"))


def status_priority(status: ColumnOrName) -> Column:
    """Return the priority of a decoded delivery status; higher values take precedence."""
    return F.coalesce(translate(status, STATUS_PRIORITY), F.lit(0))
