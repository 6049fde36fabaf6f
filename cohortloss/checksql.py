"""Plain-SQL statements of what each query returns, used to test the Spark jobs.

Each query ``NAME`` that has one keeps its statement in ``NAME.sql`` beside the
code that builds it.  Statements read the input tables under their own names
(``loan_months``, ``loan_book``, ...), use only ANSI SQL that DuckDB runs, and
may pull in shared common-table-expression fragments with a line of the form
``{{fragment}}``, which is replaced by the text of ``fragment.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{\s*([A-Za-z0-9_]+)\s*\}\}")


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def sql_text(name: str) -> str:
    """The full SQL text for ``name``, with fragments expanded."""
    files = _files()
    if name not in files:
        raise KeyError(f"no SQL statement named {name}")
    text = files[name].read_text()
    return _INCLUDE.sub(lambda m: sql_text(m.group(1)).strip().rstrip(";"), text)


def available() -> list[str]:
    """Names of the complete statements (fragments start with an underscore)."""
    return sorted(n for n in _files() if not n.startswith("_"))
