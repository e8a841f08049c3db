"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the
tests to cross-check the Spark plans. Each file is named for the query it states."""

from __future__ import annotations

from importlib import resources


INCLUDE = "-- include "


def _expand(text: str) -> str:
    lines = []
    for line in text.splitlines():
        if line.startswith(INCLUDE):
            fragment = line[len(INCLUDE):].strip()
            lines.append(_expand(resources.files(__name__).joinpath(f"_{fragment}.sql").read_text()))
        else:
            lines.append(line)
    return "\n".join(lines)


def statement(name: str) -> str:
    """The statement for ``name``, with shared fragments (``-- include x`` reads ``_x.sql``) expanded."""
    return _expand(resources.files(__name__).joinpath(f"{name}.sql").read_text())


def all_statements() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = statement(entry.name[:-4])
    return dict(sorted(out.items()))
