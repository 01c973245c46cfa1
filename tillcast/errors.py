"""User-facing errors and input validation checks that fail fast, before any expensive computation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


class InputError(ValueError):
    """A job's input or settings are invalid."""


class MissingInputError(InputError):
    """A required table, directory, model or set of rows is missing."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise ``MissingColumnsError`` if any of ``columns`` are missing, listing all that are."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"Missing from {label}: {', '.join(missing)}. Found: {', '.join(df.columns)}."
        )


def require_rows(df: DataFrame, label: str) -> None:
    """Raise ``MissingInputError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise MissingInputError(f"There are no {label}.")


def require_choice(value: str, choices: Sequence[str], label: str) -> None:
    """Raise ``InputError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise InputError(
            f"Unknown {label} {value!r}. Use one of: {', '.join(choices)}."
        )


def require_count(value: int, label: str, minimum: int = 1) -> None:
    """Raise ``InputError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise InputError(
            f"The {label} must be a whole number of at least {minimum}, not {value!r}."
        )


def require_share(value: float, label: str) -> None:
    """Raise ``InputError`` unless ``value`` is in the range (0, 1]."""
    if not 0 < value <= 1:
        raise InputError(f"The {label} must be above 0 and at most 1, not {value!r}.")
