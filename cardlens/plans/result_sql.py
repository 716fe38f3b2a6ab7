"""DuckDB SQL that states what a job returns, kept beside the jobs as .sql files.

Each file is named for the job it checks and reads the tables as views of the same
names (cards, card_drops, drop_manifests).  Batch jobs keep theirs in this package,
streaming jobs in `cardlens.streaming`.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def result_sql() -> dict[str, str]:
    """Map job name to its SQL text, for every .sql file beside the batch and streaming jobs."""
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}
