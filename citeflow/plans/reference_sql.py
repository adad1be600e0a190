"""DuckDB SQL that states what each report returns, used to test the Spark
plans.  Each report's SQL lives in ``sql/<report>.sql`` and may read the
raw tables and the other reports by name; :func:`reference_sql` resolves those
names into common table expressions so the text runs over the raw tables
alone.  ``{county}`` and ``{strict_hour}`` stand for the shared county and
strict-clock expressions."""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Expression fragments, written ``{name}`` in the SQL files.
FRAGMENTS = ("county_of", "strict_hour", "lenient_ok", "lenient_hour", "lenient_minute", "lenient_time",
             "lenient_in_range", "parsed_date")


@lru_cache(maxsize=None)
def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _expand(text).strip().rstrip(";")


def _expand(text: str) -> str:
    text = text.replace("{county}", "{county_of}")
    for name in FRAGMENTS:
        if "{" + name + "}" in text:
            text = text.replace("{" + name + "}", f"({_fragment(name)})")
    return text


@lru_cache(maxsize=None)
def _fragment(name: str) -> str:
    return _expand((SQL_DIR / f"{name}.sql").read_text().strip())


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)


def _deps(name: str, seen: list[str]) -> None:
    names = set(available())
    for dep in re.findall(r"[a-z_0-9]+", _body(name)):
        if dep in names and dep != name and dep not in seen:
            _deps(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    deps: list[str] = []
    _deps(name, deps)
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n)"
