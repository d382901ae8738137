"""Reference SQL kept beside the jobs, for checking them against another engine.

Each ``<query>.sql`` file in this folder states in plain SQL what the job of
the same name returns, over views named after the lake tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """All reference SQL texts, by query name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
