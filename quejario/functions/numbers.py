"""Numeric expressions: lossless casts, sizes, rates and hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quejario.functions.text import WHITE_SPACE

_INTEGER_PATTERN = (
    rf"\A[{WHITE_SPACE}]*?([+-]?[0-9]{{1,18}})(?:\.0*)?[{WHITE_SPACE}]*+\z"
)


def is_integer(column: str) -> Column:
    """Check whether the trimmed string is an integer, allowing forms such as "2022.0"."""
    return F.col(column).rlike(_INTEGER_PATTERN)


def parse_integer(column: str) -> Column:
    """Parse a string as a bigint, or return null. Never truncates: "2022.5" returns null."""
    return F.nullif(F.regexp_extract(column, _INTEGER_PATTERN, 1), F.lit("")).cast(
        "long"
    )


def to_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to megabytes (10^6 bytes), rounded half up to two decimal places."""
    return F.round(size_bytes.cast("decimal(20,0)") / 1_000_000, 2).cast("double")


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the Wilson score lower bound for `successes / trials`, or null for zero trials."""
    margin = z * F.sqrt(successes * (1 - F.try_divide(successes, trials)) + z * z / 4)
    bound = (successes + z * z / 2 - margin) / (trials + z * z)
    return F.when(successes > 0, bound).when(trials > 0, 0.0)


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a null-aware 64-bit hash of the given columns."""
    # A plain hash skips nulls, so it would not detect a value moving to an adjacent column.
    return F.xxhash64(*columns, *[F.isnull(name) for name in columns])
