"""The monthly pipeline: thirteen stages, each saved before downstream stages read it."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.jobs.deliverables import hand_over, require_reports
from reachmill.jobs.outputs import REPORTS, save_stage
from reachmill.operators.joins import join_skewed
from reachmill.operators.parallel import run_concurrently
from reachmill.operators.profiles import ProfiledTable, ProfileSpec
from reachmill.operators.rows import create_small_dataframe, union_by_name
from reachmill.period import MonthLike
from reachmill.plans import audience, clicks, links, messages, reports, transactions
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.stage_store import StageStore
from reachmill.sources.tables import SourceLike
from reachmill.sources.workspace import materialize, profiled


class RunPlan(MonthPlan):
    """A month's plan with its stage store and the intermediates shared by the three reports."""

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        month: MonthLike,
        settings: Settings,
        out: str | None,
    ):
        super().__init__(spark, source, month, settings)
        self.store = StageStore(spark, out, self.month)

    @cached_property
    def saved_exposure(self) -> ProfiledTable:
        sent_df = reports.filter_sent_in_month(
            self.store.fact_of_month(), self.month, self.settings
        )
        return profiled(
            reports.compute_exposure_from_fact(sent_df),
            ProfileSpec(keys=["campaign_id"]),
        )

    @cached_property
    def saved_reported(self) -> DataFrame:
        """The month's campaigns with their content dates.

        Materialized because Spark overestimates the size of a join result and could otherwise
        broadcast the fact table instead.
        """
        base_df = self.store.read("campaign_base").drop("transaction_id")
        dates_df = reports.get_catalog_dates(self.store.read("content_catalog"))
        sent_df = reports.filter_sent_in_month(base_df, self.month, self.settings)
        return materialize(reports.with_dated_content(sent_df, dates_df, self.settings))


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its dependencies.

    ``build`` receives the month's plan, then the saved tables listed in ``takes``, in order.
    ``shares`` lists the saved tables it reads through the plan. ``total`` is the column whose sum
    the run reports as a control total.
    """

    name: str
    build: Callable[..., DataFrame]
    takes: tuple[str, ...] = ()
    shares: tuple[str, ...] = ()
    total: str | None = None

    @property
    def needs(self) -> tuple[str, ...]:
        return self.takes + self.shares


def _build_campaign_links(plan: RunPlan, base: ProfiledTable) -> DataFrame:
    return links.join_campaign_links(
        base, profiled(plan.real_links, links.UTM_SOURCE_PROFILE_SPEC)
    )


def _resolve_messages(plan: RunPlan, base: ProfiledTable) -> DataFrame:
    if plan.settings.strict_transaction_lists:
        transactions.require_well_formed(base.rows)
    return plan.messages_of(transactions.listed(base.rows))[0]


def _build_delivery_log(plan: RunPlan, resolved: ProfiledTable) -> DataFrame:
    return plan.log_of(resolved.rows, resolved)


def _build_last_clicks(plan: RunPlan, campaign_links: ProfiledTable) -> DataFrame:
    return plan.last_clicks_on(campaign_links)


def _build_message_keys(plan: RunPlan, resolved: ProfiledTable) -> DataFrame:
    return messages.message_keys(resolved.rows)


def _build_best_delivery(
    plan: RunPlan, resolved: ProfiledTable, log: ProfiledTable
) -> DataFrame:
    best_receipts_df = messages.select_best_receipts_from_log(
        log.rows, plan.settings, log.domains
    )
    return messages.best_delivery(resolved.rows, best_receipts_df)


def delivered(keys: ProfiledTable, best: ProfiledTable) -> DataFrame:
    """Join each message key to its best receipt, shuffling the keys to match the receipt buckets.

    A bucket cannot be split, so a salted join is used instead if any message id is a hot key.
    """
    receipts_df = best.rows.select("temp_id", "status", "uid", "channel")
    hot_keys = keys.hot("temp_id")
    if hot_keys is None:
        return keys.rows.join(receipts_df, "temp_id")
    return join_skewed(keys.rows, receipts_df, "temp_id", hot=hot_keys)


def _build_click_fact(
    plan: RunPlan,
    base: ProfiledTable,
    campaign_links: ProfiledTable,
    keys: ProfiledTable,
    best: ProfiledTable,
    last_clicks: ProfiledTable,
) -> DataFrame:
    listings_df = transactions.count_listings(transactions.listed(base.rows))
    join_keys = ["campaign_id", "transaction_id"]
    hot_keys = keys.hot("campaign_id")
    sent_df = join_skewed(
        delivered(keys, best), listings_df, join_keys, hot=hot_keys, by="temp_id"
    )
    links_df = campaign_links.rows
    num_tasks = clicks.estimate_fact_tasks(campaign_links.rows, keys.rows)
    return clicks.click_fact(
        links_df, sent_df, last_clicks.rows, hot_keys, best.hot("uid"), num_tasks
    )


def _build_click_rate_summary(
    plan: RunPlan, base: ProfiledTable, profiles: ProfiledTable
) -> DataFrame:
    accounts_df = audience.account_types(
        plan.sources["user_master"], plan.sources["lookups"]
    )
    users_df = audience.audience(
        profiles.rows.withColumnRenamed("user_master_id", "uid"), accounts_df
    )
    campaigns_df = reports.filter_sent_in_month(base.rows, plan.month, plan.settings)
    return reports.click_rate_summary(
        campaigns_df, plan.saved_exposure.rows, users_df, plan.settings
    )


def _build_age_report(plan: RunPlan, profiles: ProfiledTable) -> DataFrame:
    users_df = profiles.rows.withColumnRenamed("user_master_id", "uid")
    exposure = plan.saved_exposure
    hot_keys = exposure.hot("campaign_id")
    return reports.age_report(plan.saved_reported, exposure.rows, users_df, hot_keys)


def _build_template_report(plan: RunPlan) -> DataFrame:
    exposure = plan.saved_exposure
    return reports.template_report(
        plan.saved_reported, exposure.rows, exposure.hot("campaign_id")
    )


_REPORT_DEPENDENCIES = ("campaign_base", "click_fact", "content_catalog")

STAGES = (
    Stage("campaign_base", lambda plan: plan.campaign_base),
    Stage("campaign_links", _build_campaign_links, ("campaign_base",)),
    Stage("resolve_messages", _resolve_messages, ("campaign_base",)),
    Stage("delivery_log", _build_delivery_log, ("resolve_messages",)),
    Stage("content_catalog", lambda plan: plan.content_catalog, total="popularity"),
    Stage("user_profiles", lambda plan: plan.user_profiles),
    Stage("last_clicks", _build_last_clicks, ("campaign_links",)),
    Stage("message_keys", _build_message_keys, ("resolve_messages",)),
    Stage("best_delivery", _build_best_delivery, ("resolve_messages", "delivery_log")),
    Stage(
        "click_fact",
        _build_click_fact,
        (
            "campaign_base",
            "campaign_links",
            "message_keys",
            "best_delivery",
            "last_clicks",
        ),
        total="user_clicked",
    ),
    Stage(
        "click_rate_summary",
        _build_click_rate_summary,
        ("campaign_base", "user_profiles"),
        shares=("click_fact",),
        total="user_clicked_count",
    ),
    Stage(
        "age_report",
        _build_age_report,
        ("user_profiles",),
        _REPORT_DEPENDENCIES,
        total="count_uid",
    ),
    Stage(
        "template_report",
        _build_template_report,
        shares=_REPORT_DEPENDENCIES,
        total="count_uid",
    ),
)


def monthly_run(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    from_stage: str | None = None,
    to_stage: str | None = None,
    only_stage: str | None = None,
) -> DataFrame:
    """Build every stage table and the four reports for a month, then deliver the reports.

    ``from_stage`` resumes an interrupted run at that stage, reading the saved earlier stages
    without modifying them. ``to_stage`` ends the run after that stage, and ``only_stage``
    reruns a single stage; both skip report delivery.

    Returns the row count and control total of each stage that ran, computed from its saved files.
    """
    plan = RunPlan(spark, source, month, settings, out)
    stages = choose_stages(from_stage, to_stage, only_stage)
    store = plan.store
    selected_names = {stage.name for stage in stages}
    for dependency in dict.fromkeys(name for stage in stages for name in stage.needs):
        if dependency not in selected_names:
            store.require(dependency)

    shared_inputs_lock = Lock()

    def run_stage(stage: Stage) -> None:
        with shared_inputs_lock if stage.shares else nullcontext():
            df = stage.build(plan, *map(store.profiled, stage.takes))
        save_stage(store, stage.name, df, settings)

    for group in _group_parallel_stages(stages):
        run_concurrently(spark, *(partial(run_stage, stage) for stage in group))

    final_steps = [partial(_compute_control_totals, store, stages)]
    if only_stage is None and to_stage is None:
        require_reports(store, REPORTS)
        final_steps.append(partial(hand_over, store))
    return run_concurrently(spark, *final_steps)[0]


def choose_stages(
    first: str | None, last: str | None, only: str | None
) -> tuple[Stage, ...]:
    """Return the stages from ``first`` through ``last`` (both optional), or the stage ``only``."""
    names = [stage.name for stage in STAGES]
    for name in (first, last, only):
        if name is not None and name not in names:
            raise SettingsError(
                f"unknown stage {name!r}; the stages are {', '.join(names)}"
            )
    if only and (first or last):
        raise SettingsError("name either a single stage or a range of stages")
    start = names.index(only or first or names[0])
    stop = names.index(only or last or names[-1])
    if stop < start:
        raise SettingsError(f"the stage {last} comes before {first}")
    return STAGES[start : stop + 1]


def _group_parallel_stages(stages: Sequence[Stage]) -> Iterator[list[Stage]]:
    """Yield groups of consecutive, mutually independent stages that can run concurrently."""
    group: list[Stage] = []
    for stage in stages:
        if any(earlier.name in stage.needs for earlier in group):
            yield group
            group = []
        group.append(stage)
    yield group


def _compute_control_totals(store: StageStore, stages: Sequence[Stage]) -> DataFrame:
    """Compute row counts and control totals in one aggregation over the saved stages.

    Each stage is seeded with a row of zeros so that empty stages still appear in the result.
    """

    def select_metrics(stage: Stage) -> DataFrame:
        return store.read(stage.name).selectExpr(
            f"'{stage.name}' AS output_name",
            "1L AS row_count",
            f"CAST({stage.total or 'NULL'} AS bigint) AS total",
        )

    zero_rows = [(stage.name, 0, 0 if stage.total else None) for stage in stages]
    seed_df = create_small_dataframe(
        store.spark, zero_rows, "output_name string, row_count bigint, total bigint"
    )
    return (
        union_by_name([seed_df, *map(select_metrics, stages)])
        .groupBy("output_name", F.lit(str(store.month)).alias("target_month"))
        .agg(F.expr("sum(row_count) AS row_count"), F.expr("sum(total) AS total"))
    )
