"""A fake DB-API module that queries Parquet files and logs one JSON line per statement."""

import json
import re
import uuid
from datetime import UTC, datetime
from pathlib import Path

import duckdb

paramstyle = "qmark"


def connect(
    folder: str, log: str, style: str, in_utc: bool = False, **connect_args
) -> "Connection":
    global paramstyle
    paramstyle = style
    return Connection(
        Path(folder), Path(log) / f"{uuid.uuid4().hex}.jsonl", in_utc, connect_args
    )


class Connection:
    """A combined connection and cursor. With ``in_utc``, timestamps are timezone-aware (UTC)."""

    def __init__(self, folder: Path, log: Path, in_utc: bool, connect_args: dict):
        self._files = duckdb.connect(config={"threads": 1})
        self._log = log
        self._login = connect_args
        self._rows: list[tuple] = []
        self._zone = UTC if in_utc else None
        for path in folder.glob("*.parquet"):
            self._files.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}/*.parquet'"
            )

    def cursor(self) -> "Connection":
        return self

    def execute(self, sql: str, params: list | dict) -> None:
        assert isinstance(params, dict) == (paramstyle in ("named", "pyformat"))
        if paramstyle == "format":
            sql %= ("?",) * len(params)
        elif paramstyle == "pyformat":
            sql %= {name: f"${name}" for name in params}
        self._rows = self._files.execute(
            re.sub(r":(k?\d+)", r"$\1", sql), params
        ).fetchall()
        entry = {
            "sql": sql,
            "keys": len(params),
            "rows": len(self._rows),
            "link": self._log.stem,
        }
        with self._log.open("a") as log:
            print(json.dumps(entry | self._login), file=log)

    def fetchmany(self, size: int) -> list[tuple]:
        batch, self._rows = self._rows[:size], self._rows[size:]
        return [tuple(map(self._zoned, row)) for row in batch]

    def fetchall(self) -> list[tuple]:
        return self.fetchmany(len(self._rows))

    def close(self) -> None:
        self._files.close()

    def _zoned(self, value: object) -> object:
        return (
            value.replace(tzinfo=self._zone) if isinstance(value, datetime) else value
        )
