"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement reads the raw tables registered as views under their names
(``wiki_records``, ``film_catalog``, ``film_ratings``, ``ratings_delivery``). The statements live
beside the job they describe; this module only gathers them by job name.
"""

from __future__ import annotations

from cinesift.plans import activity, catalog, deliveries, loads, ratings, wiki
from cinesift.streaming import ratings as streams


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement, for every job whose result plain SQL can state."""
    found: dict[str, str] = {}
    for module in (activity, wiki, catalog, ratings, deliveries, loads, streams):
        found.update(getattr(module, "REFERENCE_SQL", {}))
    return found
