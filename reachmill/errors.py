"""Exceptions for errors an operator can fix, as opposed to bugs in Spark or this library."""


class ReachmillError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class SettingsError(ReachmillError, ValueError):
    """A month, stage name or setting is invalid."""


class SourceError(ReachmillError):
    """An input table is missing, lacks a column or fails strict validation."""


class OutputError(ReachmillError):
    """A stage output or deliverable is missing, incomplete or belongs to another month."""
