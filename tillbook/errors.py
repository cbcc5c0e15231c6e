"""Exceptions that fail a job with an operator-facing message."""


class TillbookError(Exception):
    """Base class for all tillbook errors."""


class MissingInputError(TillbookError):
    """A required file, table, column or setting is missing."""


class InvalidDataError(TillbookError):
    """The input exists but contains invalid data."""


class BuildError(TillbookError):
    """One or more warehouse models failed, and their downstream models were skipped."""
