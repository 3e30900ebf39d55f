"""DuckDB statements of what some jobs return, over the landed tables as views of their names.

They state the result independently of Spark and serve as checks of the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Every statement in this folder by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
