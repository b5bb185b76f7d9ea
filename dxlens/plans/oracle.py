"""DuckDB SQL that states what some jobs return, used to test them.

Each ``sql/<name>.sql`` file computes the result of the job of the same
name over the source tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("dxlens.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
