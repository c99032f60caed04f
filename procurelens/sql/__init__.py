"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is one SELECT over the input tables registered as views under
their own names. A file may start with ``-- with: a, b`` to use the common table
expressions in ``fragments/a.sql`` and ``fragments/b.sql``; ``load`` puts them in
front. The SQL is written for clarity, not speed: it is the statement of the result
that tests compare the Spark jobs with.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _fragments(names: list[str], seen: list[str]) -> list[str]:
    for name in names:
        if name in seen:
            continue
        text = (HERE / "fragments" / f"{name}.sql").read_text()
        first = text.splitlines()[0] if text else ""
        if first.startswith("-- with:"):
            _fragments([n.strip() for n in first[len("-- with:"):].split(",") if n.strip()], seen)
        seen.append(name)
    return seen


def load(query: str) -> str:
    """The complete SQL text of ``query``."""
    text = (HERE / f"{query}.sql").read_text()
    lines = text.splitlines()
    if not lines or not lines[0].startswith("-- with:"):
        return text
    wanted = [n.strip() for n in lines[0][len("-- with:"):].split(",") if n.strip()]
    parts = []
    for name in _fragments(wanted, []):
        body = (HERE / "fragments" / f"{name}.sql").read_text()
        parts.append("\n".join(l for l in body.splitlines() if not l.startswith("-- with:")).strip())
    body = "\n".join(lines[1:]).strip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(parts) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(parts) + "\n" + body


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql"))
