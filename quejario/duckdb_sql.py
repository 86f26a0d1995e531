"""Reference SQL for validating the results of the Spark jobs against DuckDB.

Each statement is stored as `sql/<name>.sql` in the package of the code it validates. It references
input tables, and optionally other statements, by name. It can also apply the macros below to a
column. The macros are implemented independently of the Spark expressions to cross-check them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x1c-\x1f\x85]"

_MACROS = {
    "is_missing": (
        "(@ IS NULL OR @ IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',"
        " '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))"
    ),
    "as_whole": (
        r"TRY_CAST(regexp_extract(stripped(@), '^([+-]?[0-9]{1,18})(\.0*)?$', 1) AS BIGINT)"
    ),
    "as_day": (
        "CASE WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND @ NOT LIKE '0000%'"
        " THEN TRY_CAST(@ AS DATE) END"
    ),
    "stripped": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "folded": (
        r"nullif(upper(trim(regexp_replace(translate(regexp_replace(@, '[.\x{300}-\x{36F}]', '',"
        " 'g'), 'áéíóúüñÁÉÍÓÚÜÑ', 'AEIOUUNAEIOUUN'), '[^A-Za-z0-9]+', ' ', 'g'))), '')"
    ),
}


def load_statement(name: str) -> str:
    """Load the statement `name` and expand it into executable SQL."""
    return expand_statement(_find_sql_files()[name].read_text(encoding="utf-8"))


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def expand_statement(sql: str) -> str:
    """Expand the macros in `sql` and prepend the statements it references as CTEs."""
    for macro, expansion in _MACROS.items():
        template = expansion.replace("\\", "\\\\").replace("@", r"\1")
        sql = re.sub(rf"\b{macro}\(([\w.]+)\)", template, sql)
    references = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql))
    ctes = [
        f"{name} AS (\n{load_statement(name)})"
        for name in references
        if has_statement(name)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
