"""Test full, resumed and repeated monthly runs, and the jobs that overwrite individual months."""

import json
import logging
import shutil
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from reachmill import Month, MonthPlan, jobs
from reachmill.cli import main
from reachmill.errors import OutputError, SettingsError
from reachmill.jobs.deliverables import hand_over
from reachmill.jobs.monthly import STAGES, delivered
from reachmill.sources.stage_store import StageStore
from reachmill.sqlspec import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    rows,
    write_sources,
)

JUNE = Month(2024, 6)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_report(report_dir: Path) -> pd.DataFrame:
    parts = [
        pd.read_csv(part, keep_default_na=False)
        for part in sorted(report_dir.glob("part-*"))
    ]
    return pd.concat(parts)


@pytest.fixture(scope="module")
def finished(spark, untidy, tmp_path_factory):
    """Run the full monthly pipeline and return its output directory and result."""
    output_dir = tmp_path_factory.mktemp("run")
    return output_dir, jobs.monthly_run(spark, untidy, JUNE, output_dir)


@pytest.fixture
def copy_of_run(finished, tmp_path):
    def copy_output(without: str = "nothing") -> Path:
        def get_ignored_names(directory, names):
            return [name for name in names if Path(directory, name).match(without)]

        return shutil.copytree(finished[0], tmp_path / "out", ignore=get_ignored_names)

    return copy_output


def test_run_reports_control_totals(finished, untidy):
    assert_matches_sql(finished[1], untidy, load_statement("monthly_run"))


@pytest.mark.parametrize("stage", [stage.name for stage in STAGES])
def test_saved_stage_matches_its_sql(spark, finished, untidy, stage):
    assert_matches_sql(
        StageStore(spark, finished[0], JUNE).read(stage), untidy, load_statement(stage)
    )


def test_reports_are_readable_without_spark(finished, untidy):
    reports_dir = finished[0] / "2024-06" / "reports"
    assert read_report(reports_dir / "data_month_June")[
        "click_rate"
    ].is_monotonic_decreasing
    template_report = read_report(reports_dir / "Content_template_analysis_June")
    assert_same_rows(
        template_report.itertuples(index=False),
        run_query(untidy, load_statement("template_report")),
    )
    assert {
        part.suffix for part in reports_dir.glob("All_content_data_Current/part-*")
    } == {".gz"}
    assert len(json.loads((reports_dir / "bundle.json").read_text())) == 3


def test_exported_catalog_can_be_reloaded(spark, finished, untidy):
    path = finished[0] / "2024-06" / "reports" / "All_content_data_Current"
    expected_sql = f"""
        SELECT type, type_id, nullif(nullif(title, ''), 'not found'),
            nullif(nullif(specialities, ''), 'not found'), TRY_CAST(publication_date AS TIMESTAMP),
            status, reach, popularity
        FROM ({load_statement("content_catalog")})"""
    assert_same_rows(
        jobs.reload_catalog(spark, path).collect(), run_query(untidy, expected_sql)
    )


def test_resume_overwrites_only_incomplete_stage(spark, copy_of_run, untidy):
    output_dir = copy_of_run(without="age_report/*_stage.json*")
    stages_dir = output_dir / "2024-06" / "stages"
    upstream_mtimes = {
        stage.name: get_file_mtimes(stages_dir / stage.name) for stage in STAGES[:-2]
    }
    stale_files = set(stages_dir.glob("age_report/part-*"))

    cli_args = f"monthly_run --sources {untidy} --out {output_dir} --month 2024-06"
    assert main([*cli_args.split(), "--from-stage", "age_report"]) == 0

    assert upstream_mtimes == {
        name: get_file_mtimes(stages_dir / name) for name in upstream_mtimes
    }
    assert not stale_files & set(stages_dir.glob("age_report/part-*"))
    resumed_df = StageStore(spark, output_dir, JUNE).read("age_report")
    assert_matches_sql(resumed_df, untidy, load_statement("age_report"))


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("stage", ["click_fact", "template_report"])
def test_salted_stage_from_saved_inputs_matches_sql(spark, copy_of_run, untidy, stage):
    output_dir = copy_of_run(without=stage)
    jobs.monthly_run(spark, untidy, JUNE, output_dir, only_stage=stage)
    assert_matches_sql(
        StageStore(spark, output_dir, JUNE).read(stage), untidy, load_statement(stage)
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("adaptive", [False, True])
def test_bucketed_join_does_not_shuffle_best_deliveries(
    spark, finished, configure, explain, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    store = StageStore(spark, finished[0], JUNE)
    joined_df = delivered(
        store.profiled("message_keys"), store.profiled("best_delivery")
    )
    plan = explain(joined_df, "simple")
    keys_side, receipts_side = plan.split("FileScan", 1)
    assert keys_side.count("Exchange") == 1 and "Exchange" not in receipts_side
    assert "Bucketed: true" in receipts_side and not spark.catalog.listTables()
    baseline_df = store.read("message_keys").join(
        store.read("best_delivery"), "temp_id"
    )
    assert joined_df.count() == baseline_df.count() > 0


def test_single_stage_run_leaves_other_outputs_unchanged(
    spark, copy_of_run, untidy, caplog
):
    output_dir = copy_of_run()
    mtimes_before = get_file_mtimes(output_dir)
    with caplog.at_level(logging.INFO, "reachmill"):
        result = jobs.monthly_run(
            spark, untidy, JUNE, output_dir, only_stage="resolve_messages"
        )
    assert rows(result, "output_name") == [("resolve_messages",)]
    changed_dirs = {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_file_mtimes(output_dir).items()
    }
    assert changed_dirs == {"resolve_messages"}
    assert (
        "from the primary store" in caplog.text
        and "from the fallback store" in caplog.text
    )


@pytest.mark.parametrize(
    "without, complaint",
    [("click_fact", "click_fact .* missing"), ("click_fact/_stage.json", "unfinished")],
)
def test_resume_requires_completed_upstream_stages(
    spark, copy_of_run, untidy, without, complaint
):
    output_dir = copy_of_run(without)
    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(OutputError, match=complaint):
        jobs.monthly_run(
            spark, untidy, JUNE, output_dir, from_stage="click_rate_summary"
        )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_rejects_stages_saved_for_another_month(spark, finished, untidy, tmp_path):
    shutil.copytree(finished[0] / "2024-06", tmp_path / "2025-06")
    with pytest.raises(OutputError, match="campaign_base of 2024-06, not"):
        jobs.monthly_run(
            spark, untidy, "2025-06", tmp_path, only_stage="campaign_links"
        )


@pytest.mark.parametrize(
    "choice",
    [
        {"month": "2024-13"},
        {"from_stage": "step08"},
        {"only_stage": "click_fact", "from_stage": "click_fact"},
        {"from_stage": "click_fact", "to_stage": "campaign_base"},
    ],
)
def test_invalid_arguments_fail_fast(spark, tmp_path, choice):
    with pytest.raises(SettingsError):
        jobs.monthly_run(spark, tmp_path / "nowhere", out=tmp_path, **choice)
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize(
    "without, complaint",
    [
        ("Content_template*", "missing: Content_template"),
        ("Content_template*/part-*", "0 records"),
    ],
)
def test_hand_over_detects_missing_deliverable(spark, copy_of_run, without, complaint):
    with pytest.raises(OutputError, match=complaint):
        hand_over(StageStore(spark, copy_of_run(without), JUNE))


def test_empty_sources_produce_empty_reports_and_preserve_other_months(
    spark, copy_of_run, tmp_path
):
    output_dir = copy_of_run()
    june_mtimes = get_file_mtimes(output_dir)
    result = jobs.monthly_run(
        spark, write_sources(tmp_path / "empty"), "2025-06", output_dir
    )
    assert set(rows(result, "row_count", "total")) == {(0, None), (0, 0)}
    report = read_report(
        output_dir / "2025-06" / "reports" / "Speciality_month_diff_campaign_June"
    )
    assert report.empty and "count_uid" in report.columns
    assert get_file_mtimes(output_dir / "2024-06") == june_mtimes


def test_backfill_overwrites_only_requested_months(spark, copy_of_run, untidy):
    output_dir = copy_of_run()
    june_mtimes = get_file_mtimes(output_dir)
    reports_df = jobs.backfill_months(spark, untidy, "2024-03", "2023-12", output_dir)
    expected_sql = (
        f"FROM ({load_statement('backfill_months')}) WHERE report_date <= '01-03-2024'"
    )
    assert (
        assert_matches_sql(
            reports_df.where("report_date LIKE '%2024'"), untidy, expected_sql
        )
        > 0
    )
    december_df = StageStore(spark, output_dir, Month(2023, 12)).read("age_report")
    assert (
        rows(december_df) == rows(MonthPlan(spark, untidy, "2023-12").age_report) != []
    )
    assert get_file_mtimes(output_dir / "2024-06") == june_mtimes


def test_source_snapshot_reproduces_click_fact(spark, untidy, tmp_path):
    result = jobs.source_snapshot(spark, untidy, JUNE, tmp_path)
    assert_matches_sql(result, untidy, load_statement("source_snapshot"))
    fact_sql = load_statement("click_fact")
    assert_same_rows(
        run_query(tmp_path / "2024-06" / "sources", fact_sql),
        run_query(untidy, fact_sql),
    )


def test_refresh_overwrites_only_target_partition_of_click_fact(
    spark, untidy, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    columns = "campaign_id, temp_id, user_clicked"
    with pytest.raises(OutputError):
        jobs.refresh_click_fact_month(spark, untidy, output_dir)
    jobs.publish_click_fact(spark, untidy, output_dir, as_of=date(2024, 7, 2))
    may_mtimes = get_file_mtimes(output_dir / "click_fact" / "send_month=2024-05")

    def build_failing_fact(plan, owned):
        return spark.range(4).selectExpr(
            "IF(id = 3, raise_error('stop'), id) AS campaign_id"
        )

    published_mtimes = get_file_mtimes(output_dir / "click_fact")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(MonthPlan, "fact_of", build_failing_fact)
        jobs.refresh_click_fact_month(spark, untidy, output_dir)
    assert get_file_mtimes(output_dir / "click_fact") == published_mtimes

    def query_expected(statement_name: str, operator: str) -> list[tuple]:
        month_filter = f"strftime(final_datetime, '%Y-%m') {operator} '2024-06'"
        return run_query(
            untidy,
            f"SELECT {columns} FROM ({load_statement(statement_name)}) WHERE {month_filter}",
        )

    other_month_rows = query_expected("click_fact_at_run_date", "<>")
    fact_df = jobs.refresh_click_fact_month(spark, untidy, output_dir)
    assert_same_rows(
        rows(fact_df, *columns.split(", ")),
        other_month_rows + query_expected("click_fact", "="),
    )
    fact_df = jobs.refresh_click_fact_month(
        spark, write_sources(tmp_path / "empty"), output_dir
    )
    assert_same_rows(rows(fact_df, *columns.split(", ")), other_month_rows)
    assert (
        may_mtimes
        and get_file_mtimes(output_dir / "click_fact" / "send_month=2024-05")
        == may_mtimes
    )
