"""A fake JDBC source that records SQL statements and runs them against local files."""

from dataclasses import dataclass, field

import pyarrow as pa

from reachmill import Database
from reachmill.operators.rows import union_by_name
from tests.support import connect


@dataclass(frozen=True)
class Recorder(Database):
    """Read from the folder in ``url``, with one partition per predicate like the JDBC source."""

    sent: list[str] = field(default_factory=list)
    answers: list[int] = field(default_factory=list)

    def load(self, spark, sql, predicates=None):
        statements = [
            f"SELECT * FROM ({sql}) source_rows WHERE {p}"
            for p in predicates or ["1 = 1"]
        ]
        with connect(self.url) as connection:
            results = [pa.table(connection.sql(statement)) for statement in statements]
        self.sent.extend(statements)
        self.answers.extend(map(len, results))
        return union_by_name(
            spark.createDataFrame(result).coalesce(1) for result in results
        )
