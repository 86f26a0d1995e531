"""Sliding windows of template tokens, with typed placeholders for numbers, units and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholders are encoded as their type id, and literal tokens as their hash with the sign bit set.
NUMBER, UNIT, NAME = 1, 2, 3

MIN_LITERAL_SHARE = 1 / 3

_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|\p{Nd}++|[%\p{Sc}]"
_CAPITALISED = r"^\p{Lu}\p{Ll}"

# English numbers that are written as one word.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of time, length, mass, volume, currency and other measures. Regular plurals also match.
UNIT_NOUNS = """
    second minute hour day week month year decade millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile acre milligram gram kilogram ounce pound ton tonne
    milliliter liter millilitre litre cup pint quart gallon cent dollar euro peso rupee degree
    volt watt joule calorie byte kilobyte megabyte gigabyte
""".split()

# Units with irregular plurals, abbreviations and symbols.
OTHER_UNITS = """
    inch inches foot feet percent yen ms sec min hr hrs mm cm km ft yd mg kg oz lb lbs ml mph kph
    kb mb gb kw kwh % $ € £ ¥
""".split()

# Words that are capitalised at the start of a sentence but are not proper nouns.
SENTENCE_START_WORDS = """
    after an and are at before but calculate can each find for he her his how if in is it on she
    that the their then there they this to we what when where which who why with you
""".split()


def explode_template_windows(df: DataFrame, width: int) -> DataFrame:
    """Explode `text` into one row per sliding window of `width` tokens.

    Replaces `text` with the window's `position`, `key`, `template` and lowercase `values`, and the
    text's `n_tokens`. A text shorter than `width` yields one window, or none if it has no tokens.
    Templates that are mostly placeholders are too generic, so their key also hashes the values.
    """
    other_cols = df.drop("text").columns
    tokenised = (
        df.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("values", F.transform("tokens", F.lower))
        .withColumn("template", F.zip_with("tokens", "values", _canonicalize_token))
    )
    n_tokens = F.size("values")
    positions = F.when(
        n_tokens > 0, F.sequence(F.lit(0), F.greatest(n_tokens - width, F.lit(0)))
    )
    position = F.col("position")
    tokens = [
        F.coalesce(F.get("template", position + offset), F.lit(0))
        for offset in range(width)
    ]
    n_literals = sum(F.shiftrightunsigned(token, 63) for token in tokens)
    values = F.slice("values", position + 1, width)
    return tokenised.withColumn("position", F.explode(positions)).select(
        *other_cols,
        "position",
        F.xxhash64(
            *tokens, F.when(n_literals < MIN_LITERAL_SHARE * width, values)
        ).alias("key"),
        F.slice("template", position + 1, width).alias("template"),
        values.alias("values"),
        n_tokens.alias("n_tokens"),
    )


def _canonicalize_token(token: Column, value: Column) -> Column:
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]
    starts_with_digit = (value >= "0") & (value < ":")
    return (
        F.when(starts_with_digit | value.isin(NUMBER_WORDS), NUMBER)
        .when(value.isin(units), UNIT)
        .when(
            (token != value)
            & token.rlike(_CAPITALISED)
            & ~value.isin(SENTENCE_START_WORDS),
            NAME,
        )
        .otherwise(F.xxhash64(value).bitwiseOR(F.lit(-(2**63))))
    )
