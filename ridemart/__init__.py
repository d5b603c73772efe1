"""ridemart: bike-share analytics on Spark.

Cleans raw rider, plan, bike, station, city and trip tables into typed silver
tables, joins and aggregates them into a daily activity table, and serves
role-restricted reads, privilege audits and data-quality reports over them.
Everything is expressed with DataFrame operations so that Catalyst plans it
and the work is spread over the cluster.
"""

from ridemart.config import RunConfig

__all__ = ["RunConfig"]
