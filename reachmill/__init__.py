"""Campaign and content engagement analytics on Apache Spark.

Reports which messages about which content were sent to which physicians, and who clicked.
"""

from reachmill.content_types import ContentType
from reachmill.period import Month
from reachmill.plans.month import MonthPlan
from reachmill.settings import Settings
from reachmill.sources.database import Database, DatabaseQuery
from reachmill.sources.key_lookup import Client
from reachmill.sources.tables import Sources

__all__ = [
    "Client",
    "ContentType",
    "Database",
    "DatabaseQuery",
    "Month",
    "MonthPlan",
    "Settings",
    "Sources",
]
