"""Load settings and database sources from a TOML file. See the README for an example."""

import os
import tomllib
from dataclasses import dataclass, field, replace
from pathlib import Path

from reachmill.content_types import ContentType, NativeTable
from reachmill.errors import SettingsError
from reachmill.settings import Settings
from reachmill.sources.database import Database, DatabaseQuery
from reachmill.sources.key_lookup import Client

_SECTIONS = ("settings", "content_types", "databases", "tables")


@dataclass(frozen=True)
class Configuration:
    settings: Settings = field(default_factory=Settings)
    tables: dict[str, list[DatabaseQuery]] = field(default_factory=dict)
    databases: dict[str, Database] = field(default_factory=dict)


def load_configuration(path: str | os.PathLike) -> Configuration:
    """Load a TOML config file. Passwords are read from the environment variables it names."""
    try:
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := sorted(sections.keys() - set(_SECTIONS)):
            raise SettingsError(f"{path} has unknown sections: {', '.join(unknown)}")
        databases = {
            name: _parse_database(**db)
            for name, db in sections.get("databases", {}).items()
        }
        tables = {
            name: [_parse_query(databases, **query) for query in queries]
            for name, queries in sections.get("tables", {}).items()
        }
        return Configuration(_parse_settings(sections), tables, databases)
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot use {path}: {error}") from error


def _parse_settings(sections: dict) -> Settings:
    overrides = sections.get("settings", {})
    settings = Settings(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
    )
    custom_types = (
        _parse_content_type(**entry) for entry in sections.get("content_types", [])
    )
    return replace(settings, content_types=(*settings.content_types, *custom_types))


def _parse_content_type(**entry) -> ContentType:
    native_tables = {
        name: NativeTable(**entry[name])
        for name in ("items", "specialities")
        if name in entry
    }
    return ContentType(**entry | native_tables)


def _parse_database(password_variable: str | None = None, **connection) -> Database:
    if password_variable is not None and password_variable not in os.environ:
        raise SettingsError(f"the environment variable {password_variable} is not set")
    password = None if password_variable is None else os.environ[password_variable]
    if "client" in connection:
        connection["client"] = _parse_client(**connection["client"])
    return Database(password=password, **connection)


def _parse_client(module: str, **arguments) -> Client:
    return Client(module, arguments)


def _parse_query(
    databases: dict[str, Database], database: str, **query
) -> DatabaseQuery:
    if database not in databases:
        raise SettingsError(
            f"a table is read from the database {database}, which is not defined"
        )
    return DatabaseQuery(databases[database], **query)
