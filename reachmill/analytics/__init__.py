"""Analyses of campaigns, readers and content beyond the monthly reports."""

from reachmill.analytics.attribution import (
    campaign_read_lift,
    channel_removal_effect,
    click_attribution,
    holdout_lift,
    time_to_click,
)
from reachmill.analytics.audiences import (
    control_group_sample,
    similar_campaign_audiences,
)
from reachmill.analytics.campaigns import (
    campaign_funnel,
    channel_trend_monthly,
    engagement_rollup,
    message_fatigue,
    message_outcomes,
    repeated_promotions,
    send_time_response,
    speciality_targeting,
    template_ranking,
)
from reachmill.analytics.content import (
    content_rank,
    content_shelf_life,
    next_content,
    top_content_by_speciality,
    unpromoted_content,
)
from reachmill.analytics.planning import send_plan
from reachmill.analytics.readers import (
    reader_retention,
    rolling_active_readers,
    user_engagement_profile,
)
from reachmill.analytics.sketches import (
    approx_content_reach,
    approx_delivery_latency,
    approx_heavy_links,
    approx_reach_to_date,
)
from reachmill.analytics.tags import tag_communities, tag_reach

__all__ = [
    "approx_content_reach",
    "approx_delivery_latency",
    "approx_heavy_links",
    "approx_reach_to_date",
    "campaign_funnel",
    "campaign_read_lift",
    "channel_removal_effect",
    "channel_trend_monthly",
    "click_attribution",
    "content_rank",
    "content_shelf_life",
    "control_group_sample",
    "engagement_rollup",
    "holdout_lift",
    "message_fatigue",
    "message_outcomes",
    "next_content",
    "reader_retention",
    "repeated_promotions",
    "rolling_active_readers",
    "send_plan",
    "send_time_response",
    "similar_campaign_audiences",
    "speciality_targeting",
    "tag_communities",
    "tag_reach",
    "template_ranking",
    "time_to_click",
    "top_content_by_speciality",
    "unpromoted_content",
    "user_engagement_profile",
]
