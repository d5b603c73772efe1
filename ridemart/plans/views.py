"""Stored per-role views of gold.

Every role allowed to read gold gets its own folder of Parquet files holding
only the rows its policies allow, plus a catalog view over it. Sharing only a
role's folder is what isolates that consumer; the in-session checks of
:mod:`ridemart.operators.governance` do not.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.operators import governance
from ridemart.sources.tables import TableStore, replace_view


def view_name(table: str, role: str) -> str:
    """Catalog name of ``role``'s view of ``table``, different for every role.

    Small letters and digits stay, ``_`` is doubled, and any other character is
    written as its code between two ``_``.
    """
    def spelled(found: re.Match) -> str:
        return "__" if found[0] == "_" else f"_{ord(found[0]):x}_"

    return f"{table}__{re.sub(r'[^0-9a-z]', spelled, role)}"


def publish_role_views(
    store: TableStore,
    gold: DataFrame,
    schema: str,
    table: str,
    grant_log: DataFrame,
    tables: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """Store each allowed role's rows of ``schema.table`` and return them with a ``role`` column.

    One write, with a folder of its own for each role's rows; a role with very
    many rows is written by several tasks. Then one catalog view per allowed
    role. Refused roles get neither rows nor a view, and the view of a role that
    has lost access is dropped; an allowed role without a policy gets an empty view.
    """
    spark = gold.sparkSession
    visible = governance.role_visibility(gold, schema, table, grant_log, tables, policies)
    by_role = f"{table}_by_role"
    stored = store.refresh(visible.hint("rebalance", F.col("role")), schema, by_role, None, partition_by="role")
    grants = governance.effective_grants(grant_log, tables)
    allowed = {view_name(table, r.role): r.role for r in governance.readers(grants, schema, table).collect()}
    for found in spark.catalog.listTables(schema):
        if found.name.startswith(f"{table}__") and found.name not in allowed:
            spark.sql(f"DROP VIEW IF EXISTS `{schema}`.`{found.name}`")
    columns = ", ".join(f"`{c}`" for c in gold.columns)
    for name, role in allowed.items():
        text = role.replace("\\", "\\\\").replace("'", "\\'")
        replace_view(spark, f"`{schema}`.`{name}`", f"SELECT {columns} FROM `{schema}`.`{by_role}` WHERE role = '{text}'")
    return stored.select("role", *gold.columns)
