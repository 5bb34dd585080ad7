"""Reference SQL definitions of job outputs.

Most jobs have a ``.sql`` file of the same name alongside them. It defines the expected result in
the simplest way, ignoring scalability, and the tests compare the job's output against it. The files
use the DuckDB dialect.

A file can reference another as a table by declaring it on a ``-- uses:`` line, and can parse
strings with the macros in ``SQL_MACROS``, such as ``as_time(e.start)``.
"""

from __future__ import annotations

import re
from pathlib import Path

_IS_NUMBER_SQL = r"regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"

# Each macro takes one column, which is substituted for the @ placeholder.
SQL_MACROS = {
    "as_delivered": "CASE WHEN @ NOT IN ('', 'NA', 'null', 'NULL') THEN @ END",
    "as_stripped": r"""CASE WHEN @ NOT IN ('NA', 'null') THEN
        nullif(regexp_replace(@, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') END""",
    "as_day": r"""CASE WHEN contains(@, '0000') THEN NULL
        WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') THEN try_strptime(@, '%Y-%m-%d')
        WHEN regexp_full_match(@, '\d\d-\d\d-\d{4}') THEN try_strptime(@, '%d-%m-%Y') END::DATE""",
    "as_month_first": r"""CASE WHEN regexp_full_match(@, '\d\d?/\d\d?/\d{4}')
        AND NOT contains(@, '0000') THEN try_strptime(@, '%m/%d/%Y') END::DATE""",
    "as_time": rf"""CASE WHEN regexp_matches(@, '^ *0000') THEN NULL
        WHEN regexp_full_match(@, ' *\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE}:[0-5]\d'
            || '(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE})?)? *')
        THEN try_cast(regexp_extract(@, '[\d-]{{10}}([T ][\d:.]+)?') AS TIMESTAMP) END""",
    "as_number": f"""CASE WHEN {_IS_NUMBER_SQL} AND (abs(try_cast(@ AS DOUBLE)) < 1e28
        OR try_cast(@ AS DECIMAL(38, 10)) IS NOT NULL) THEN try_cast(@ AS DOUBLE) END""",
    "as_amount": f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast(@ AS DECIMAL(38, 10)) END",
    "as_name": r"""left(regexp_replace(coalesce(nullif(
        trim(regexp_replace(lower(@), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'col'),
        '^(\d)', 'c_\1'), 63)""",
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_COLUMN_PATTERN = r"[\w.]+|COLUMNS\(\*(?: EXCLUDE \([\w, ]+\))?\)"
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(({_COLUMN_PATTERN})\)")


class SqlDefinitions:
    """Registry of the ``.sql`` files in this package and any extra directories, keyed by name."""

    def __init__(self, *extra_dirs: Path) -> None:
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            path.stem: path
            for directory in search_dirs
            for path in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement over views named after the source tables."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql}\n)"
            for cte_name, sql in self._with_uses(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_uses(self, name: str) -> dict[str, str]:
        """Return the expanded SQL for a definition and its dependencies, in dependency order."""
        sql = self._files[name].read_text(encoding="utf-8")
        dependencies: dict[str, str] = {}
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                dependencies |= self._with_uses(dependency)
        return dependencies | {name: _MACRO_CALL_PATTERN.sub(_expand_macro, sql)}


def _expand_macro(call: re.Match) -> str:
    macro_name, column = call.groups()
    return f"({SQL_MACROS[macro_name].replace('@', column)})"
