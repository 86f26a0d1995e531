"""Column expressions for complaint records."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quejario import model
from quejario.functions.numbers import is_integer
from quejario.functions.text import is_missing, strip


def is_complete() -> Column:
    """Check whether a raw record has a case number, a filing date and a status."""
    return ~reduce(operator.or_, [is_missing(name) for name in model.MANDATORY_COLUMNS])


def has_invalid_year() -> Column:
    """Check whether a raw record's creation year is present but not an integer."""
    return ~is_missing("anio_creacion") & ~is_integer("anio_creacion")


def case_no() -> Column:
    """Return the trimmed case number; the stored value keeps its surrounding whitespace."""
    return strip("expediente")


def filing_day() -> Column:
    return F.col("fecha_ingreso").cast("date")


def filing_year() -> Column:
    return F.year("fecha_ingreso")


def has_status(*statuses: str) -> Column:
    """Check whether the status exactly matches one of `statuses`."""
    return F.col("estado_procesal").isin(*statuses)


def is_unresolved() -> Column:
    return has_status(model.UNRESOLVED)


def is_resolved() -> Column:
    return has_status(model.RESOLVED)


def is_decided() -> Column:
    return has_status(*model.DECIDED_STATUSES)


def is_open() -> Column:
    return has_status(*model.OPEN_STATUSES)
