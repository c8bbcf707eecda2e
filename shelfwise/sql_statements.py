"""SQL statements of what several jobs return, kept beside the code that computes them.

Each ``<name>.sql`` file in the package is either a query (its name is the job name) or a shared relation
that queries build on. A file lists the relations it reads in a first line ``-- uses: a, b``; ``statement``
expands them, dependencies first, into one ``WITH`` clause. The statements read the raw tables under their
own names and are written in plain SQL that DuckDB runs, so tests can compare a job with an independent
engine.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$")


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    first, _, rest = text.partition("\n")
    match = _USES.match(first.strip())
    if not match:
        return [], text.strip().rstrip(";")
    uses = [u.strip() for u in match.group(1).split(",") if u.strip()]
    return uses, rest.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _parse(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    return expand(_files()[name].read_text())


def expand(text: str) -> str:
    """Resolve the ``-- uses:`` line of a statement against the package's shared relations."""
    first, _, rest = text.partition("\n")
    match = _USES.match(first.strip())
    uses = [u.strip() for u in match.group(1).split(",") if u.strip()] if match else []
    body = (rest if match else text).strip().rstrip(";")
    deps: list[str] = []
    for dep in uses:
        _order(dep, deps)
        if dep not in deps:
            deps.append(dep)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parse(d)[1]}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(_files())
