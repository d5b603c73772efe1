-- Reference result over the row-policy log.
-- Policies in force: the latest statement per (schema, table, policy name) decides.
SELECT table_schema, table_name, policy_name, command, grantee, predicate_column, predicate_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY table_schema, table_name, policy_name ORDER BY seq DESC) AS newest
  FROM row_policies
) AS ordered
WHERE newest = 1 AND action = 'CREATE'
