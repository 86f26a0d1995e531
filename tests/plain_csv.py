"""A slow, character-by-character reference CSV parser used to validate the Spark reader."""

from __future__ import annotations

import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from quejario import model
from quejario.functions.text import NULL_TOKENS


@dataclass
class ParsedFile:
    verdict: str
    header: list[str]
    records: list[dict[str, str | None]]

    @property
    def complete(self) -> list[dict[str, str | None]]:
        return [
            r for r in self.records if None not in map(r.get, model.MANDATORY_COLUMNS)
        ]

    @property
    def load_verdict(self) -> str:
        years = [record["anio_creacion"] for record in self.complete]
        has_invalid_year = any(
            year is not None and _parse_int(year) is None for year in years
        )
        return (
            "bad_year"
            if self.verdict == "landed" and has_invalid_year
            else self.verdict
        )

    @property
    def clean(self) -> list[dict]:
        if self.load_verdict != "landed":
            return []
        return [
            record
            | {
                name: record[name] and record[name].strip()
                for name in model.TEXT_COLUMNS
            }
            | {name: _parse_int(record[name]) for name in ("_id", "anio_creacion")}
            | {"fecha_ingreso": _parse_day(record["fecha_ingreso"])}
            for record in self.complete
        ]


def parse_file(content: str | None) -> ParsedFile:
    if content is None:
        return ParsedFile("absent", [], [])
    rows, has_unclosed_quote = split(content)
    if not rows:
        return ParsedFile("empty", [], [])
    header, *data_rows = rows
    if has_unclosed_quote or any(len(row) > len(header) for row in data_rows):
        return ParsedFile("malformed", [], [])

    def get_value(row: list[str], name: str) -> str | None:
        fields = [field for column, field in zip(header, row) if column == name]
        return fields[0] if fields and fields[0] not in NULL_TOKENS else None

    records = [
        {name: get_value(row, name) for name in model.COLUMNS} for row in data_rows
    ]
    verdict = "missing_columns" if set(model.COLUMNS) - set(header) else "landed"
    return ParsedFile(verdict, header, records)


def split(content: str) -> tuple[list[list[str]], bool]:
    """Return the parsed CSV rows and whether the content ends inside a quoted field."""
    rows = []
    fields = [""]
    raw_record = ""
    state = "start"
    for char in content.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            if char == '"':
                state = "after quote"
            else:
                fields[-1] += char
        elif char == '"' and state in ("start", "after quote"):
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "start"
        elif char in "\r\n":
            if raw_record.strip(" \t"):
                rows.append(fields)
            fields, raw_record, state = [""], "", "start"
            continue
        else:
            fields[-1] += char
            state = "bare"
        raw_record += char
    return ([*rows, fields], True) if state == "quoted" else (rows, False)


def parse_date(text: str) -> tuple[str, datetime | None]:
    """Return the format name and datetime if the whole text is a valid date, else ("none", None)."""
    year, part = "([0-9]{4})", "([0-9]{1,2})"
    patterns = {
        "iso": f"{year}-{part}-{part}",
        "iso_time": f"{year}-{part}-{part}[ T]([0-9][0-9]):([0-9][0-9]):([0-9][0-9])",
        "day_first": f"{part}/{part}/{year}",
        "year_first": f"{year}/{part}/{part}",
    }
    for date_format, pattern in patterns.items():
        if match := re.fullmatch(pattern, text):
            with suppress(ValueError):
                parts = match.groups()[:: -1 if date_format == "day_first" else 1]
                return date_format, datetime(*map(int, parts))
    return "none", None


def _parse_int(text: str | None) -> int | None:
    match = text and re.fullmatch(r"([+-]?[0-9]{1,18})(\.0*)?", text.strip())
    return int(match[1]) if match else None


def _parse_day(text: str) -> datetime | None:
    match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None
