"""Expected-result SQL (DuckDB dialect) stating what several jobs return, for testing them.

Each ``<job>.sql`` file computes the job's result with exact 128-bit integer
arithmetic for rounded decimals, over tables registered as views under
their names, with the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
