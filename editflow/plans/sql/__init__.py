"""Reference SQL for the jobs, in DuckDB's dialect over the landed tables registered
as views under their names. Each file states what the job of the same name
returns; files starting with ``_`` are shared preambles that others include with
a first line ``-- include: <file>``."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of one job, with its preamble included."""
    text = (_HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- include:"):
        preamble = (_HERE / first.split(":", 1)[1].strip()).read_text()
        return preamble.rstrip() + "\n" + rest
    return text


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one."""
    return {p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql"))
            if not p.stem.startswith("_")}
