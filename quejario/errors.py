"""Exceptions raised when a job rejects its input."""

from __future__ import annotations

from collections.abc import Iterable


class InvalidExtractError(ValueError):
    """An extract failed validation and cannot be loaded."""


class MissingColumnsError(InvalidExtractError):
    """An extract is missing required columns."""

    def __init__(self, missing: Iterable[str]) -> None:
        self.missing = sorted(missing)
        super().__init__(
            f"the extract lacks required columns: {', '.join(self.missing)}"
        )


class InvalidYearError(InvalidExtractError):
    """One or more complete records have a non-integer creation year."""

    def __init__(self, records: int, example: str) -> None:
        self.records = records
        super().__init__(
            f"{records} complete record(s) have an anio_creacion that is no whole number, "
            f"such as {example!r}"
        )


class IncompleteLoadError(RuntimeError):
    """An unfinished job left stored tables incomplete or with data from two different loads."""
