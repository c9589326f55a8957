"""Machine learning jobs.

Each job writes its outputs under ``<out>/<job>``: the ``model``, the scored table, and holdout
metrics in ``quality.json``.
"""

from reachmill.models.effects import content_age_effect
from reachmill.models.forecast import daily_reads_forecast
from reachmill.models.recommendations import content_recommendations
from reachmill.models.response import click_propensity, rejection_risk
from reachmill.models.segments import reader_segments
from reachmill.models.specialities import (
    content_speciality_suggest,
    speciality_inference,
)
from reachmill.models.uplift import campaign_uplift

__all__ = [
    "campaign_uplift",
    "click_propensity",
    "content_age_effect",
    "content_recommendations",
    "content_speciality_suggest",
    "daily_reads_forecast",
    "reader_segments",
    "rejection_risk",
    "speciality_inference",
]
