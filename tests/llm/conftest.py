import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(autouse=True)
def adaptive(configure):
    """Enable adaptive query execution so the corpus operators run as they do in production."""
    configure("spark.sql.adaptive.enabled", "true")


@pytest.fixture(params=["odd", "empty"])
def records(request) -> list[tuple]:
    """Parametrize a test over edge-case records and empty input."""
    return EDGE_CASE_TEXTS if request.param == "odd" else []


@pytest.fixture
def docs(spark, records):
    return documents(spark, records)
