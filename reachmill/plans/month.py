"""Builds each table of a month's dataflow directly from the sources, skipping unneeded stages."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.hot_keys import Hot, get_hot_key_threshold
from reachmill.operators.joins import fits_broadcast, join_skewed
from reachmill.operators.narrowing import Keys
from reachmill.operators.parallel import (
    apply_partitioned_by_key,
    run_concurrently,
    spread,
    estimate_num_tasks,
)
from reachmill.operators.profiles import ProfiledTable, ProfileSpec
from reachmill.operators.rows import repeat_rows
from reachmill.period import Month, MonthLike
from reachmill.plans import (
    campaigns,
    clicks,
    content,
    links,
    messages,
    reports,
    transactions,
)
from reachmill.plans.audience import load_audience, load_profiles, resolve_profiles
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.schemas import get_stage_columns
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, profiled

_MESSAGES_PROFILE_SPEC = ProfileSpec(
    keys=["transaction_id", "campaign_id"], domains=["id"]
)
_LINKS_PROFILE_SPEC = ProfileSpec(domains=["shorturl_id"])
_RECEIPTS_PROFILE_SPEC = ProfileSpec(keys=["uid"], domains=messages.RANKING_COLUMNS)


class MonthPlan:
    """Exposes a month's tables as DataFrames built from the sources.

    The monthly run builds each stage from its persisted upstream stages. Computing a single table
    does not require them, and four optimizations produce the same rows at a much lower cost:

    * Ownership is resolved per transaction before any messages are read. Reports then filter to
      the month's campaigns; filtering any earlier would give incorrect results.
    * Messages, receipts and visits are filtered to the relevant keys before aggregation. Each is
      read once and materialized unless it is small; hot keys are detected during that write.
    * Each message's best receipt is selected in one aggregation, skipping the delivery log.
    * Click fact totals are derived from link counts, without building the fact table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        month: MonthLike,
        settings: Settings = DEFAULTS,
    ):
        self.month = Month.parse(month)
        self.sources = Sources.of(spark, source)
        self.settings = settings
        self._messages: ProfiledTable | None = None
        self._receipts: ProfiledTable | None = None

    @cached_property
    def all_campaigns(self) -> DataFrame:
        return campaigns.normalise(self.sources["campaigns"])

    @cached_property
    def window(self) -> DataFrame:
        """Campaigns in the year-to-date reporting window, before any lookup joins."""
        in_window = campaigns.is_in_reporting_window(self.month, self.settings)
        return campaigns.filter_traceable(self.all_campaigns).where(in_window)

    @cached_property
    def named_campaigns(self) -> DataFrame:
        """In-window campaigns with the service and channel names most plans group or filter by."""
        return campaigns.with_service_and_channel(self.window, self.sources["lookups"])

    @cached_property
    def campaign_base(self) -> DataFrame:
        return campaigns.build_campaign_base(self.window, self.sources["lookups"])

    @cached_property
    def real_links(self) -> DataFrame:
        dictionary = self.sources["shortlink_dictionaries"]
        short_urls = self.sources["shortlink_short_urls"]
        return links.real_links(dictionary, short_urls, self.month, self.settings)

    @cached_property
    def distinct_links(self) -> DataFrame:
        return links.distinct_links(self.real_links)

    @cached_property
    def campaign_links(self) -> DataFrame:
        links_df = self._paired(self.campaign_base, self.real_links)
        return links_df.select(*get_stage_columns("campaign_links"))

    @cached_property
    def listed_transactions(self) -> DataFrame:
        if self.settings.strict_transaction_lists:
            transactions.require_well_formed(self.window)
        return transactions.listed(self.window)

    @cached_property
    def owned_transactions(self) -> DataFrame:
        return transactions.owners(self.listed_transactions)

    @property
    def hot_campaigns(self) -> Hot:
        """Hot campaign keys in the last requested messages, defaulting to the full window."""
        if self._messages is None:
            self.messages_of(self.owned_transactions)
        return self._messages.hot("campaign_id")

    @property
    def hot_users(self) -> Hot:
        """Hot recipient keys in the last requested deliveries, defaulting to the full window."""
        if self._receipts is None:
            self.deliveries_of(self.owned_transactions)
        return self._receipts.hot("uid")

    @cached_property
    def resolve_messages(self) -> DataFrame:
        return self.messages_of(self.listed_transactions)[0]

    @cached_property
    def delivery_log(self) -> DataFrame:
        return self.log_of(*self.messages_of(self.listed_transactions))

    @cached_property
    def message_keys(self) -> DataFrame:
        return messages.message_keys(self.messages_of(self.owned_transactions)[0])

    @cached_property
    def best_delivery(self) -> DataFrame:
        return self._with_best_receipts(self.owned_transactions, messages.best_delivery)

    @cached_property
    def used_links(self) -> DataFrame:
        """Links used by at least one in-window campaign, without expanding them per campaign."""
        utm_sources = self.window.select("campaign_utmsource").distinct()
        return join_skewed(
            self.real_links, utm_sources, "campaign_utmsource", "left_semi"
        )

    @cached_property
    def last_clicks(self) -> DataFrame:
        return self.last_clicks_on(
            profiled(self.used_links.select("shorturl_id"), _LINKS_PROFILE_SPEC)
        )

    @cached_property
    def click_fact(self) -> DataFrame:
        return self.fact_of(self.owned_transactions)

    @cached_property
    def sent_messages(self) -> DataFrame:
        """Distinct campaign-message pairs in the click fact, without link or click details."""
        return self._sent(self.owned_transactions)

    @cached_property
    def message_outcomes(self) -> DataFrame:
        """The click fact aggregated to one row per campaign and message."""
        return self._outcomes(lambda: self.sent_messages, self.window)

    @cached_property
    def content_catalog(self) -> DataFrame:
        tables = (
            self.sources[name] for name in ("content_items", "content_terms", "lookups")
        )
        types = self.settings.content_types
        return content.catalog(
            *tables, content.compute_reach(self.sources, types), types
        )

    @cached_property
    def user_profiles(self) -> DataFrame:
        return resolve_profiles(
            self.sources["user_data_index"], self.sources["lookups"]
        )

    @cached_property
    def audience(self) -> DataFrame:
        return load_audience(self.sources)

    @cached_property
    def month_campaigns(self) -> DataFrame:
        """Campaigns included in the click-rate summary."""
        return reports.filter_sent_in_month(
            self.named_campaigns, self.month, self.settings
        )

    @cached_property
    def reported_campaigns(self) -> DataFrame:
        """Campaigns included in the engagement reports, with publication date and template."""
        dates = reports.get_item_dates(self.sources["content_items"], self.settings)
        dated_df = reports.with_dated_content(
            self.month_campaigns, dates, self.settings
        )
        enriched_df = campaigns.with_templates(dated_df, self.sources["lookups"])
        return self.scope(enriched_df, "publication_date", "template_content")

    @cached_property
    def reported_exposure(self) -> DataFrame:
        return self.exposure_of(self.reported_campaigns)

    @cached_property
    def report_base(self) -> DataFrame:
        scope = self.reported_campaigns
        deliveries, links_df, visits = self._fact_inputs(
            self.owned_by(scope), lambda: self.links_of(scope)
        )
        hot_keys = self.hot_campaigns, self.hot_users
        clicks_df = clicks.build_link_clicks(deliveries, links_df, visits, *hot_keys)
        fact = repeat_rows(
            clicks_df.withColumn("copies", F.expr("copies * listings")), "copies"
        )
        return reports.report_base(scope, fact, self.audience, *hot_keys)

    @cached_property
    def click_rate_summary(self) -> DataFrame:
        scope = self.scope(self.month_campaigns)
        exposure = self.exposure_of(scope)
        return reports.click_rate_summary(scope, exposure, self.audience, self.settings)

    @cached_property
    def age_report(self) -> DataFrame:
        scope = self.reported_campaigns
        users = load_profiles(self.sources, "speciality")
        return reports.age_report(
            scope, self.reported_exposure, users, self.hot_campaigns
        )

    @cached_property
    def template_report(self) -> DataFrame:
        scope = self.reported_campaigns
        return reports.template_report(
            scope, self.reported_exposure, self.hot_campaigns
        )

    def together(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently and return their results."""
        return run_concurrently(self.sources.spark, *steps)

    def scope(self, campaigns_df: DataFrame, *columns: str) -> DataFrame:
        """Materialize campaigns with the common report columns and any extra ``columns``.

        A report references its campaigns several times. Materializing them avoids recomputation
        and lets Spark see that the table is small.
        """
        selected_df = campaigns_df.select(
            *(
                "campaign_id",
                "campaign_utmsource",
                "service_name",
                "campaign_content_id",
            ),
            *("channel_name", "final_datetime", *columns),
        )
        return materialize(selected_df)

    def owned_by(self, campaigns_df: DataFrame) -> DataFrame:
        """Return these campaigns' transactions, with ownership resolved over the full window."""
        campaign_ids = campaigns_df.select("campaign_id")
        return self.owned_transactions.join(campaign_ids, "campaign_id", "left_semi")

    def links_of(self, campaigns_df: DataFrame) -> DataFrame:
        """Return one row per campaign and link, with the link's ``copies`` count."""
        campaign_keys = campaigns_df.select("campaign_id", "campaign_utmsource")
        links_df = self._paired(campaign_keys, self.distinct_links)
        return links_df.select("campaign_id", "shorturl_id", "copies")

    def messages_of(self, txns_df: DataFrame) -> tuple[DataFrame, ProfiledTable]:
        """Return the transactions' resolved messages and their materialized source rows."""
        table = self._messages = profiled(
            self._with_messages(txns_df), _MESSAGES_PROFILE_SPEC
        )
        return (
            messages.resolve_stored_messages(table.rows, table.hot("transaction_id")),
            table,
        )

    def receipts_of(self, messages_table: ProfiledTable) -> DataFrame:
        """Return receipts for these messages. The filter is approximate and may include others."""
        message_ids = Keys.of(messages_table, "id", "temp_id")
        logs = self.sources.matching("notification_logs", message_ids, exact=False)
        return logs.drop("logged_at", "loaded_on")

    def log_of(
        self, resolved_df: DataFrame, messages_table: ProfiledTable
    ) -> DataFrame:
        """Build the messages' delivery log. ``messages_table`` must contain all of their IDs."""
        # Rereading a single key range of a small table is cheaper than materializing it.
        span = messages_table.span("id")
        is_cheap = (
            span is not None
            and span.dense
            and self.sources.is_small("notification_logs")
        )
        logs = profiled(
            self.receipts_of(messages_table),
            ProfileSpec(keys=["temp_id"]),
            unless=is_cheap,
        )
        return messages.delivery_log(resolved_df, logs.rows, logs.hot("temp_id"))

    def last_clicks_on(self, links_table: ProfiledTable) -> DataFrame:
        return clicks.last_clicks(self._last_visits(links_table), self.settings)

    def deliveries_of(self, owned_txns: DataFrame) -> DataFrame:
        """Return one row per owned transaction and message with a usable receipt."""
        return self._received(owned_txns, "transaction_id", "listings")

    def fact_of(self, owned_txns: DataFrame) -> DataFrame:
        """Build the click fact rows for the given transactions."""
        deliveries, links_df, visits = self._fact_inputs(
            owned_txns, lambda: self.campaign_links
        )
        sent_df = spread(deliveries, "temp_id")
        num_tasks = clicks.estimate_fact_tasks(links_df, self._messages.rows)
        return clicks.click_fact(
            links_df, sent_df, visits, self.hot_campaigns, self.hot_users, num_tasks
        )

    def exposure_of(
        self, scope: DataFrame, owned_txns: DataFrame | None = None
    ) -> DataFrame:
        """Compute fact row and click counts per campaign and user for the campaigns in ``scope``.

        Pass ``owned_txns`` when transaction ownership is not determined by this month's window.
        """
        deliveries, (links_df, click_counts) = self.together(
            lambda: self.deliveries_of(
                self.owned_by(scope) if owned_txns is None else owned_txns
            ),
            lambda: self._clicked_rows(scope),
        )
        per_user = deliveries.groupBy("campaign_id", "uid").agg(
            F.expr("sum(listings) AS listings")
        )
        link_counts = clicks.with_link_counts(
            scope.select("campaign_id", links.UTM_SOURCE_COLUMN), links_df
        )
        sent_df = join_skewed(
            per_user, link_counts, "campaign_id", hot=self.hot_campaigns, by="uid"
        )
        return clicks.with_clicked_rows(sent_df, click_counts).selectExpr(
            "campaign_id",
            "uid",
            "listings * link_rows AS fact_rows",
            "listings * clicked_rows AS clicks",
        )

    def sent_by(self, campaigns_df: DataFrame) -> DataFrame:
        """Return sent messages for the given campaigns only."""
        return self._sent(self.owned_by(campaigns_df))

    def outcomes_of(self, campaigns_df: DataFrame) -> DataFrame:
        """Return message outcomes for the given campaigns only."""
        return self._outcomes(lambda: self.sent_by(campaigns_df), campaigns_df)

    def _fact_inputs(
        self, owned_txns: DataFrame, build_links: Callable[[], DataFrame]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the deliveries, the materialized links and the last clicks on those links."""

        def load_links_and_clicks() -> tuple[DataFrame, DataFrame]:
            links_table = profiled(build_links(), _LINKS_PROFILE_SPEC)
            return links_table.rows, self.last_clicks_on(links_table)

        deliveries, link_inputs = self.together(
            lambda: self.deliveries_of(owned_txns), load_links_and_clicks
        )
        return deliveries, *link_inputs

    def _paired(self, campaigns_df: DataFrame, links_df: DataFrame) -> DataFrame:
        is_small = all(
            map(self.sources.is_small, ("campaigns", "shortlink_dictionaries"))
        )
        join_inputs = self.together(
            lambda: profiled(
                campaigns_df, links.UTM_SOURCE_PROFILE_SPEC, unless=is_small
            ),
            lambda: profiled(links_df, links.UTM_SOURCE_PROFILE_SPEC, unless=is_small),
        )
        return links.join_campaign_links(*join_inputs)

    def _with_messages(self, txns_df: DataFrame) -> DataFrame:
        """Join messages, pre-filtering and materializing them for salting if the join shuffles."""
        table_name = "notification_temp"
        join_key = "transaction_id"
        if self.sources.is_small(table_name):
            return messages.join_transaction_messages(txns_df, self.sources[table_name])
        txns_df = materialize(txns_df)
        messages_df = self.sources.matching(
            table_name, Keys(txns_df.select(join_key)), exact=False
        )
        if fits_broadcast(txns_df):
            return messages.join_transaction_messages(txns_df, messages_df)
        messages_table = profiled(messages_df, ProfileSpec(keys=[join_key]))
        num_tasks = estimate_num_tasks(self.sources.spark, messages_table.profile.rows)
        return messages.join_transaction_messages(
            txns_df, messages_table.rows, messages_table.hot(join_key), num_tasks
        )

    def _sent(self, owned_txns: DataFrame) -> DataFrame:
        campaigns_df = clicks.with_link_counts(
            self.named_campaigns, self.distinct_links
        ).selectExpr(
            *(
                "campaign_id",
                "final_datetime AS sent_at",
                "channel_name",
                "service_name",
            ),
            *("campaign_content_id", "campaign_utmsource", "links"),
        )
        deliveries = self._received(owned_txns)
        return join_skewed(
            deliveries,
            campaigns_df,
            "campaign_id",
            hot=self.hot_campaigns,
            by="temp_id",
        )

    def _outcomes(
        self, build_sent: Callable[[], DataFrame], campaigns_df: DataFrame
    ) -> DataFrame:
        sent_df, (_, click_counts) = self.together(
            build_sent, lambda: self._clicked_rows(campaigns_df)
        )
        return clicks.with_clicked_rows(
            sent_df, click_counts, self.hot_users
        ).selectExpr(
            *(
                "campaign_id",
                "temp_id",
                "uid",
                "sent_at",
                "channel_name",
                "service_name",
            ),
            *("campaign_content_id", "status", "links"),
            "CAST(clicked_rows > 0 AS bigint) AS clicked",
        )

    def _received(self, owned_txns: DataFrame, *extra_columns: str) -> DataFrame:
        def join_receipts(
            resolved_df: DataFrame, best_receipts: DataFrame
        ) -> DataFrame:
            keys = resolved_df.selectExpr(
                "campaign_id", *extra_columns, "id AS temp_id"
            ).distinct()
            return keys.join(best_receipts, "temp_id")

        return self._with_best_receipts(
            owned_txns,
            join_receipts,
            saved_from=get_hot_key_threshold(self.sources.spark),
        )

    def _with_best_receipts(
        self,
        owned_txns: DataFrame,
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
        saved_from: int = 0,
    ) -> DataFrame:
        """Apply ``join_fn`` to the transactions' messages and their best receipts.

        Both inputs are aggregated and joined in the same tasks. Receipts are materialized and
        profiled first, unless the message count is below ``saved_from``.
        """
        resolved_df, messages_table = self.messages_of(owned_txns)
        candidates = self._contenders(
            messages_table, few=messages_table.profile.rows < saved_from
        )

        def join_best_receipts(
            messages_df: DataFrame, receipts: DataFrame
        ) -> DataFrame:
            best_receipts = messages.best_receipts(
                receipts, self.settings, candidates.domains
            )
            return join_fn(
                messages_df.withColumnRenamed("temp_id", "id"), best_receipts
            )

        tables = resolved_df.withColumnRenamed("id", "temp_id"), candidates.rows
        ids = candidates.rows.select("temp_id").union(messages_table.rows.select("id"))
        return apply_partitioned_by_key(
            join_best_receipts,
            tables,
            ids,
            candidates.profile.rows + messages_table.profile.rows,
        )

    def _contenders(self, messages_table: ProfiledTable, few: bool) -> ProfiledTable:
        logs = self.receipts_of(messages_table)
        if self.settings.receipt_per_recipient:
            logs = materialize(logs)
        candidates = messages.get_candidate_receipts(logs, self.settings)
        receipts_table = self._receipts = profiled(
            candidates, _RECEIPTS_PROFILE_SPEC, unless=few
        )
        return receipts_table

    def _last_visits(self, links_table: ProfiledTable) -> DataFrame:
        link_ids = Keys.of(links_table, "shorturl_id", "short_url_id")
        return self.sources.summarised("short_url_visits", clicks.LAST_VISITS, link_ids)

    def _clicked_rows(self, campaigns_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return materialized links for these UTM sources and visited-link counts per user."""
        links_df = join_skewed(
            self.distinct_links, campaigns_df, "campaign_utmsource", "left_semi"
        )
        links_table = profiled(links_df, _LINKS_PROFILE_SPEC)
        is_small = self.sources.is_small("short_url_visits")
        visits = profiled(
            self._last_visits(links_table),
            ProfileSpec(keys=["short_url_id"]),
            unless=is_small,
        )
        return links_table.rows, clicks.clicked_rows(
            links_table.rows, visits.rows, visits.hot("short_url_id")
        )
