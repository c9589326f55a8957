import pytest

from reachmill import Client
from reachmill.cli import JOBS, build_parser, main
from reachmill.config_file import load_configuration
from reachmill.errors import SettingsError
from tests.support import rows, write_sources

# The host and user are dummy values.
CONFIGURATION = """
[settings]
include_january = true
report_channels = ["email"]

[[content_types]]
code = 9
label = "Quiz"
service = "Quizzes"
activity_type = 21

[databases.crm]
url = "jdbc:mysql://crm.example.org/crm"
user = "reports"
password_variable = "EXAMPLE_PASSWORD"
client = { module = "pymysql", host = "crm.example.org" }

[[tables.user_master]]
database = "crm"
sql = "SELECT * FROM user_master"
key = "user_master_id"
"""


@pytest.fixture
def config_file(tmp_path, monkeypatch):
    monkeypatch.setenv("EXAMPLE_PASSWORD", "made up for the test")
    path = tmp_path / "reachmill.toml"
    path.write_text(CONFIGURATION)
    return path


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert len(JOBS) > 80 and all(name in help_text for name in JOBS)


def test_loads_configuration_file(config_file):
    configuration = load_configuration(config_file)
    assert configuration.settings.report_channels == ("email",)
    assert configuration.settings.content_types[-1].label == "Quiz"
    (user_query,) = configuration.tables["user_master"]
    assert (user_query.key, user_query.database.password) == (
        "user_master_id",
        "made up for the test",
    )
    assert user_query.database.client == Client("pymysql", {"host": "crm.example.org"})


@pytest.mark.parametrize(
    "right, wrong",
    [
        ("include_january", "with_january"),
        ("[settings]", "[setings]"),
        ('database = "crm"', 'database = "erp"'),
        ("EXAMPLE_PASSWORD", "UNSET_PASSWORD"),
    ],
)
def test_rejects_invalid_configuration(config_file, right, wrong):
    config_file.write_text(CONFIGURATION.replace(right, wrong))
    with pytest.raises(SettingsError):
        load_configuration(config_file)


def test_job_runs_with_configured_settings(spark, config_file, tmp_path):
    items = [{"content_type": 9, "content_id": 4}]
    source_dir = write_sources(tmp_path / "in", content_items=items)
    output_dir = tmp_path / "result"
    command = f"content_reach --sources {source_dir} --config {config_file} --save {output_dir}"
    assert main(command.split()) == 0
    assert rows(spark.read.parquet(str(output_dir))) == [(9, 4, 0, 0)]


def test_invalid_month_or_stage_exits_with_error(tmp_path, capsys):
    assert main(["monthly_run", "--out", str(tmp_path), "--month", "June"]) == 1
    assert "YYYY-MM" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["monthly_run", "--out", str(tmp_path), "--only-stage", "mail"])
