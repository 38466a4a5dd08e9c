"""Reference SQL for DuckDB, one file per job in ``sql/``, over the same tables
registered as views under their names.  Each states the job's result directly (whole
history, plain windows) and serves as an independent check of the Spark plans.
In a file, ``{valid_events}`` expands to the shared definitions of decoded and accepted
events and onboarding times, ``{changes}`` to the real connection changes from an empty
graph, and ``{live}`` to the live graph replayed from the stored edges.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Job name to its DuckDB SQL."""
    parts = {"{valid_events}": _read("_valid_events").strip(), "{changes}": _read("_changes").strip(),
             "{live}": _read("_live").strip()}
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        text = path.read_text(encoding="utf-8")
        for marker, fragment in parts.items():
            text = text.replace(marker, fragment)
        out[path.stem] = text
    return out
