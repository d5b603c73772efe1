"""Reference SQL (DuckDB dialect) stating what some queries return.

A query's ``<query>.sql`` file sits beside the module that implements it, in
:mod:`ridemart.plans` or :mod:`ridemart.operators`. It computes the query's
result over the raw tables, registered as views under their own names, with
``as_of`` 2025-01-01 and times read as UTC. The tests compare the Spark jobs
with it.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("ridemart.plans", "ridemart.operators")

# Queries whose result is, by design, that of another query: the stored,
# streamed and incrementally refreshed forms of silver trips and of gold.
SAME_RESULT = {
    "full_refresh": "gold_daily_activity",
    "layout_time_range": "gold_daily_activity",
    "streaming_gold_daily_activity": "gold_daily_activity",
    "gold_incremental_refresh": "gold_daily_activity",
    "layout_key_lookup": "silver_bike_rentals",
    "streaming_silver_rentals": "silver_bike_rentals",
    "table_full_refresh": "silver_cities",
}


def reference_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out = {}
    for pkg in PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    for name, same in SAME_RESULT.items():
        if same in out:
            out[name] = out[same]
    return out
