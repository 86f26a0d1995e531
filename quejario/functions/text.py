"""Text expressions for null tokens, trimming and normalization. Each takes a column name.

Cleaning applies most of them to a dozen columns. They are written as SQL because that takes one
JVM call, whereas the Column API needs several per operator and literal.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 29 Unicode whitespace code points; U+3000 is the highest.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def is_null_token(column: str) -> Column:
    """Check whether the untrimmed value exactly matches a null token."""
    return F.expr(f"{quote_identifier(column)} IN {NULL_TOKENS}")


def is_missing(column: str) -> Column:
    """Check whether a raw value is null or a null token."""
    quoted_col = quote_identifier(column)
    return F.expr(f"{quoted_col} IS NULL OR {quoted_col} IN {NULL_TOKENS}")


def null_if_token(column: str) -> Column:
    """Replace null tokens with null."""
    quoted_col = quote_identifier(column)
    return F.expr(f"IF({quoted_col} IN {NULL_TOKENS}, NULL, {quoted_col})")


def has_text(column: str) -> Column:
    """Check whether a value is neither null nor empty."""
    return F.isnotnull(column) & (F.col(column) != "")


def strip(column: str) -> Column:
    """Trim all Unicode whitespace from both ends; Spark's `trim` only removes spaces.

    Trimming by a character set is slow, so values with printable ASCII at both ends skip it.
    """
    quoted_col = quote_identifier(column)
    last_byte = f"substring(binary({quoted_col}), -1)"
    starts_printable = f"{quoted_col} >= '!' AND {quoted_col} < '~'"
    ends_printable = f"{last_byte} > X'20' AND {last_byte} < X'7F'"
    return F.expr(
        f"IF({starts_printable} AND {ends_printable}, {quoted_col}, btrim({quoted_col}, '{WHITE_SPACE}'))"
    )


def normalize_text(column: str) -> Column:
    """Build a comparison key that ignores case, Spanish accents and punctuation.

    "Compañía Sol, S.A." becomes "COMPANIA SOL SA". Text without letters or digits becomes null.
    """
    stripped = F.regexp_replace(column, r"[.\x{0300}-\x{036F}]", "")
    uppercased = F.translate(
        stripped,
        "áéíóúüñÁÉÍÓÚÜÑ" + string.ascii_lowercase,
        "AEIOUUNAEIOUUN" + string.ascii_uppercase,
    )
    return F.nullif(F.trim(F.regexp_replace(uppercased, "[^A-Z0-9]+", " ")), F.lit(""))


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
