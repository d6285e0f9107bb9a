"""DuckDB statements of what some queries return, used as independent tests.

Each ``<query>.sql`` file beside this module computes one query over views
named after the raw tables; ``parts/`` holds shared steps that are not
queries themselves.  A file may start with ``-- uses: a, b``: the
statements of ``a`` and ``b`` (and, in turn, what they use) are then
available to it as named relations, and :func:`statement` joins them into a
single ``WITH`` statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)
_LANDED_BY = re.compile(r"^--\s*landed by:\s*(.*)$", re.MULTILINE)
_COMPARE = re.compile(r"^--\s*compare landed by:\s*(.*)$", re.MULTILINE)
FEEDS = ("sales_feed", "indicator_feed", "weather_feed")


def _compare(name: str, specs: str) -> str:
    """Build the used relations once per ``<timestamp> AS <suffix>`` cutoff.

    Each copy reads the feeds restricted to rows landed by its cutoff and is
    named ``<relation>__<suffix>``; the statement refers to those names.
    """
    deps = [n for n in _order(name, []) if n != name]
    parts = []
    for spec in specs.split(","):
        ts, suffix = [x.strip() for x in re.split(r"\s+AS\s+", spec.strip())]
        names = list(FEEDS) + deps
        pattern = re.compile(r"\b(" + "|".join(map(re.escape, names)) + r")\b")
        parts += [f"{f}__{suffix} AS (SELECT * FROM {f} WHERE landed_at <= TIMESTAMP '{ts}')"
                  for f in FEEDS]
        parts += [f"{n}__{suffix} AS (\n{pattern.sub(lambda m: m.group(1) + '__' + suffix, _text(n))}\n)"
                  for n in deps]
    parts.append(f"{name} AS (\n{_text(name)}\n)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"


def _text(name: str) -> str:
    """A statement beside this module, or a shared part in ``parts/``."""
    path = _HERE / f"{name}.sql"
    if not path.exists():
        path = _HERE / "parts" / f"{name}.sql"
    return path.read_text()


def _uses(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def statement(name: str) -> str:
    """The complete DuckDB statement for ``name``.

    A ``-- landed by: <timestamp>`` line in the file restricts the three
    feeds to rows landed at or before that time for the whole statement; a
    ``-- compare landed by: <t1> AS a, <t2> AS b`` line builds what it uses
    once per cutoff (see :func:`_compare`).
    """
    compare = _COMPARE.search(_text(name))
    if compare:
        return _compare(name, compare.group(1))
    chain = _order(name, [])
    parts = [f"{n} AS (\n{_text(n)}\n)" for n in chain]
    cutoff = _LANDED_BY.search(_text(name))
    if cutoff:
        ts = cutoff.group(1).strip()
        parts = [f"{f} AS (SELECT * FROM {f} WHERE landed_at <= TIMESTAMP '{ts}')"
                 for f in FEEDS] + parts
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql"))}
