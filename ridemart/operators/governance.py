"""Privileges and row policies as data.

The source system enforces access inside its server. Here privileges and
policies are tables: an ordered log of GRANT / REVOKE statements, an ordered
log of CREATE / DROP POLICY statements and a catalog of existing tables.
Reducing a log to what is in force is a window-free ``max_by`` per key; an
audit is a left join against the result; a role's view of a table is an
ordinary filter built from its policies, which Catalyst pushes to the scan.

This is not a security boundary: whoever holds the session or the files can
read everything. To isolate a consumer, store the role's view and share only
that location (:func:`publish_role_views`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.operators.joins import broadcast_if_small

# Privileges that ALL stands for, on a schema and on a table.
SCHEMA_PRIVILEGES = ["USAGE", "CREATE"]
TABLE_PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"]

GRANT_KEY = ["grantee", "table_schema", "table_name", "privilege_type"]
POLICY_KEY = ["table_schema", "table_name", "policy_name"]


def _expanded_privileges(log: DataFrame) -> DataFrame:
    """Replace ALL by the privileges it stands for on the statement's target."""
    spark = log.sparkSession
    all_map = spark.createDataFrame(
        [(True, p) for p in SCHEMA_PRIVILEGES] + [(False, p) for p in TABLE_PRIVILEGES],
        "on_schema boolean, expanded string",
    )
    on_schema = F.col("table_name").isNull()
    tagged = log.withColumn("on_schema", on_schema)
    alls = tagged.where(F.col("privilege_type") == "ALL").join(F.broadcast(all_map), "on_schema")
    alls = alls.drop("privilege_type").withColumnRenamed("expanded", "privilege_type")
    plain = tagged.where(F.col("privilege_type") != "ALL")
    return plain.unionByName(alls).drop("on_schema")


def _expanded_tables(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Replace the '*' target by every catalog table of that schema."""
    listed = tables.select("table_schema", F.col("table_name").alias("listed_name")).distinct()
    star = (
        log.where(F.col("table_name") == "*")
        .join(broadcast_if_small(listed), "table_schema")
        .drop("table_name")
        .withColumnRenamed("listed_name", "table_name")
    )
    other = log.where(F.col("table_name").isNull() | (F.col("table_name") != "*"))
    return other.unionByName(star)


def effective_grants(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Privileges in force after applying ``log`` in ``seq`` order.

    ``table_name`` NULL targets the schema, '*' every table ``tables`` lists
    in that schema, any other name that table. ALL expands per target. For
    each (grantee, schema, table, privilege) the statement with the highest
    ``seq`` decides; only grants are kept, once each.
    """
    statements = _expanded_privileges(_expanded_tables(log, tables))
    decided = statements.groupBy(*GRANT_KEY).agg(F.max_by("action", "seq").alias("last_action"))
    return decided.where(F.col("last_action") == "GRANT").select(*GRANT_KEY)


def effective_row_policies(policies: DataFrame) -> DataFrame:
    """Policies in force: per (schema, table, name) the highest-``seq`` statement decides.

    A CREATE puts the policy in force with its command, grantee and predicate;
    a DROP removes it; a later CREATE of the same name replaces it.
    """
    last = policies.groupBy(*POLICY_KEY).agg(
        F.max_by(
            F.struct("action", "command", "grantee", "predicate_column", "predicate_value"), "seq"
        ).alias("s")
    )
    return last.where(F.col("s.action") == "CREATE").select(
        *POLICY_KEY, "s.command", "s.grantee", "s.predicate_column", "s.predicate_value"
    )


def can_read(grants: DataFrame, role: str, schema: str, table: str) -> bool:
    """Whether ``role`` holds USAGE on ``schema`` and SELECT on ``schema.table``.

    Fetches at most two rows from the (small) effective-grants result.
    """
    needed = (F.col("grantee") == role) & (F.col("table_schema") == schema) & (
        (F.col("table_name").isNull() & (F.col("privilege_type") == "USAGE"))
        | ((F.col("table_name") == table) & (F.col("privilege_type") == "SELECT"))
    )
    found = grants.where(needed).select("table_name").distinct().limit(2).collect()
    return len(found) == 2


def row_security_on(tables: DataFrame, schema: str, table: str) -> bool:
    """Whether the catalog marks ``schema.table`` for row-level security."""
    rows = (
        tables.where((F.col("table_schema") == schema) & (F.col("table_name") == table) & F.col("row_security"))
        .limit(1)
        .collect()
    )
    return len(rows) > 0


def policy_predicate(policies_in_force: DataFrame, schema: str, table: str, role: str) -> Column:
    """The OR of the role's SELECT policies on the table, as a column predicate.

    Starts from FALSE, so a role without a policy sees no row. A policy with
    no predicate column allows every row; otherwise the named column must
    equal the value exactly, and a NULL never matches. The policy list of one
    role on one table is small; it is fetched to build the predicate.
    """
    rows = (
        policies_in_force.where(
            (F.col("table_schema") == schema)
            & (F.col("table_name") == table)
            & (F.col("command") == "SELECT")
            & (F.col("grantee") == role)
        )
        .select("predicate_column", "predicate_value")
        .distinct()
        .collect()
    )
    cond = F.lit(False)
    for r in rows:
        if r.predicate_column is None:
            cond = cond | F.lit(True)
        else:
            cond = cond | F.coalesce(F.col(r.predicate_column) == F.lit(r.predicate_value), F.lit(False))
    return cond


def apply_row_policies(
    df: DataFrame, schema: str, table: str, role: str, policies: DataFrame, tables: DataFrame
) -> DataFrame:
    """Rows of ``df`` (the stored ``schema.table``) that ``role``'s policies allow.

    ``policies`` is the statement log. Without row security on the table every
    row is kept; privileges play no part.
    """
    if not row_security_on(tables, schema, table):
        return df
    return df.where(policy_predicate(effective_row_policies(policies), schema, table, role))


def read_as(
    df: DataFrame,
    role: str,
    schema: str,
    table: str,
    grant_log: DataFrame,
    tables: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """``df`` (the content of ``schema.table``) as ``role`` may read it.

    Raises :class:`PermissionError` before any data is read unless the role
    holds USAGE on the schema and SELECT on the table; then applies the row
    policies.
    """
    grants = effective_grants(grant_log, tables)
    if not can_read(grants, role, schema, table):
        raise PermissionError(f"role {role!r} may not read {schema}.{table}")
    return apply_row_policies(df, schema, table, role, policies, tables)


def audit_schemas(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Schema-level questions (``table_name`` NULL): ``held`` true or false, never NULL."""
    held = grants.where(F.col("table_name").isNull()).select(
        "grantee", "table_schema", "privilege_type", F.lit(True).alias("held")
    )
    q = requests.where(F.col("table_name").isNull())
    return q.join(broadcast_if_small(held), ["grantee", "table_schema", "privilege_type"], "left").select(
        "request_id", "grantee", "table_schema", "privilege_type", F.coalesce("held", F.lit(False)).alias("held")
    )


def audit_tables(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Table-level questions: ``held`` true when that table privilege is in force."""
    held = grants.where(F.col("table_name").isNotNull()).select(*GRANT_KEY, F.lit(True).alias("held"))
    q = requests.where(F.col("table_name").isNotNull())
    return q.join(broadcast_if_small(held), GRANT_KEY, "left").select(
        "request_id",
        "grantee",
        "table_schema",
        "table_name",
        "privilege_type",
        F.coalesce("held", F.lit(False)).alias("held"),
    )


def decide_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Every request decided: a table access also needs USAGE on its schema."""
    exact = broadcast_if_small(grants.select(*GRANT_KEY, F.lit(True).alias("exact")))
    usage = grants.where(F.col("table_name").isNull() & (F.col("privilege_type") == "USAGE")).select(
        "grantee", "table_schema", F.lit(True).alias("usage")
    )
    r = requests.select("request_id", *GRANT_KEY)
    with_exact = r.join(
        exact,
        (r.grantee == exact.grantee)
        & (r.table_schema == exact.table_schema)
        & r.table_name.eqNullSafe(exact.table_name)
        & (r.privilege_type == exact.privilege_type),
        "left",
    ).select(r.request_id, r.grantee, r.table_schema, r.table_name, F.col("exact"))
    decided = with_exact.join(broadcast_if_small(usage), ["grantee", "table_schema"], "left")
    allowed = F.coalesce(F.col("exact"), F.lit(False)) & (
        F.col("table_name").isNull() | F.coalesce(F.col("usage"), F.lit(False))
    )
    return decided.select("request_id", allowed.alias("allowed"))


def list_privileges(grants: DataFrame, role: str) -> DataFrame:
    """The role's table privileges in force, ordered by schema then table."""
    return (
        grants.where((F.col("grantee") == role) & F.col("table_name").isNotNull())
        .select(*GRANT_KEY)
        .orderBy("table_schema", "table_name", "privilege_type")
    )


def readers(grants: DataFrame, schema: str, table: str) -> DataFrame:
    """Roles holding USAGE on ``schema`` and SELECT on ``schema.table``: one ``role`` column."""
    usage = grants.where(
        F.col("table_name").isNull() & (F.col("table_schema") == schema) & (F.col("privilege_type") == "USAGE")
    ).select("grantee")
    select = grants.where(
        (F.col("table_name") == table) & (F.col("table_schema") == schema) & (F.col("privilege_type") == "SELECT")
    ).select("grantee")
    return usage.intersect(select).withColumnRenamed("grantee", "role")


def role_visibility(
    df: DataFrame,
    schema: str,
    table: str,
    grant_log: DataFrame,
    tables: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """One row per (role allowed to read ``schema.table``, row of ``df`` it may see).

    Adds a leading ``role`` column. The readers and their policies are a few
    catalog records, fetched to the driver once; each row of ``df`` is then
    tagged with the roles whose policies allow it in a single narrow pass (no
    join, no shuffle), and exploded. A row several policies of one role allow
    appears once for that role.
    """
    grants = effective_grants(grant_log, tables)
    allowed = [r.role for r in readers(grants, schema, table).collect()]
    if not allowed:
        return df.select(F.lit(None).cast("string").alias("role"), *df.columns).limit(0)
    if row_security_on(tables, schema, table):
        in_force = effective_row_policies(policies).where(
            (F.col("table_schema") == schema) & (F.col("table_name") == table) & (F.col("command") == "SELECT")
        )
        rules = in_force.select("grantee", "predicate_column", "predicate_value").distinct().collect()
        tags = []
        for r in rules:
            if r.grantee not in allowed:
                continue
            if r.predicate_column is None:
                match = F.lit(True)
            else:
                match = F.coalesce(F.col(r.predicate_column) == F.lit(r.predicate_value), F.lit(False))
            tags.append(F.when(match, F.lit(r.grantee)))
    else:
        tags = [F.lit(role) for role in allowed]
    if not tags:
        return df.select(F.lit(None).cast("string").alias("role"), *df.columns).limit(0)
    roles = F.array_distinct(F.array_compact(F.array(*tags)))
    return df.select(F.explode(roles).alias("role"), *df.columns)


def role_row_counts(
    df: DataFrame,
    schema: str,
    table: str,
    grant_log: DataFrame,
    tables: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """Per distinct grantee of the log: ``can_read`` and ``visible_rows`` (NULL when refused)."""
    grants = effective_grants(grant_log, tables)
    roles = grant_log.select(F.col("grantee").alias("role")).distinct()
    can = readers(grants, schema, table).withColumn("can_read", F.lit(True))
    seen = (
        role_visibility(df, schema, table, grant_log, tables, policies)
        .groupBy("role")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    out = roles.join(can, "role", "left").join(seen, "role", "left")
    can_read = F.coalesce(F.col("can_read"), F.lit(False))
    return out.select(
        F.col("role").alias("grantee"),
        can_read.alias("can_read"),
        F.when(can_read, F.coalesce(F.col("rows"), F.lit(0).cast("long"))).alias("visible_rows"),
    )
