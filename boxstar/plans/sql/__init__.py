"""Reference SQL for the jobs, one ``<job>.sql`` file each.

Each file states, in DuckDB SQL over the input tables registered under their
names, what the job of the same name returns. Tests compare the jobs with
these statements; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every reference file."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
