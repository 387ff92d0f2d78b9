"""Reference SQL (DuckDB dialect) stating what queries return, used to test them.

``model.sql`` defines the warehouse tables as common table expressions over the
source tables; each ``<query>.sql`` file is a final SELECT over them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / name).read_text()


def reference_sql() -> dict[str, str]:
    """Query name → complete SQL text."""
    model = _read("model.sql").strip().rstrip(",")
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name == "model.sql":
            continue
        body = path.read_text().strip().rstrip(";")
        if body[:5].upper() == "WITH ":
            out[path.stem] = f"WITH {model},\n{body[5:]}"
        else:
            out[path.stem] = f"WITH {model}\n{body}"
    return out
