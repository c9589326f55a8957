import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reachmill.operators.hot_keys import HOT_KEY_ROWS_CONF
from reachmill.period import MONTH_ENV_VAR
from reachmill.sources.schemas import SOURCE_SCHEMAS
from tests.dense_tables import generate_dense_tables
from tests.support import write_sources

# Non-nullable columns per table. Tables not in KEYED_TABLES may contain duplicate rows.
NON_NULL_COLUMNS = {
    "campaigns": {"id"},
    "lookups": {"id", "kind", "name"},
    "shortlink_dictionaries": set(),
    "shortlink_short_urls": {"id"},
    "notification_temp": {"id", "store"},
    "notification_logs": {"store", "loaded_on"},
    "short_url_visits": {"loaded_on"},
    "user_data_index": {"uid"},
    "user_master": {"user_master_id"},
    "content_items": {"content_id", "content_type"},
    "content_terms": {"bridge"},
    "user_activities": {"loaded_on"},
    "campaign_holdouts": {"campaign_id"},
}
KEYED_TABLES = {
    "campaigns",
    "lookups",
    "shortlink_short_urls",
    "user_data_index",
    "user_master",
    "content_items",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession tuned for many small queries, in a time zone with daylight saving."""
    spark_dir = tmp_path_factory.mktemp("spark")
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(
            "SPARK_SUBMIT_OPTS", f"{jit_options} -Dderby.system.home={spark_dir}"
        )
        session = (
            SparkSession.builder.master("local[*]")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "4g")
            .config("spark.sql.shuffle.partitions", "2")
            .config("spark.sql.adaptive.enabled", "false")
            .config("spark.sql.session.timeZone", "America/New_York")
            .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
            .config("spark.checkpoint.dir", str(spark_dir / "shared"))
            .config("spark.sql.codegen.cache.maxEntries", "5000")
            .config("spark.python.sql.dataFrameDebugging.enabled", "false")
            .getOrCreate()
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def sample_month():
    """Set the default reporting month to the month covered by the sample tables."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(MONTH_ENV_VAR, "2024-06")
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def explain(capsys):
    def get_query_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins so small tables get the same plans as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def small_hot_keys(configure):
    """Lower the hot key threshold to 40 rows so small tables cover both hot and regular paths."""
    configure(HOT_KEY_ROWS_CONF, 40)


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def untidy_tables(sample) -> dict[str, pa.Table]:
    """Return the sample tables with extra nulls and duplicate rows injected where allowed."""
    rng = np.random.default_rng(7)
    tables = {}
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(sample / f"{name}.parquet")
        for index, column in enumerate(table.column_names):
            if column not in NON_NULL_COLUMNS[name]:
                null_mask = rng.random(len(table)) < 0.01
                table = table.set_column(
                    index, column, pc.if_else(null_mask, None, table[column])
                )
        if name not in KEYED_TABLES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        tables[name] = table.take(rng.permutation(len(table)))
    return tables


@pytest.fixture(scope="session")
def untidy(untidy_tables, tmp_path_factory) -> Path:
    return write_sources(tmp_path_factory.mktemp("untidy"), **untidy_tables)


@pytest.fixture(scope="session")
def dense(tmp_path_factory) -> Path:
    return write_sources(
        tmp_path_factory.mktemp("dense"), **generate_dense_tables(seed=1)
    )


@pytest.fixture(params=["untidy", "dense"])
def folder(request) -> Path:
    """Parametrize a test over realistic tables and small tables dense with edge cases."""
    return request.getfixturevalue(request.param)
