-- Reference result over the access-control tables.
-- Every request decided: table access also needs USAGE on its schema.
WITH held AS (
  SELECT grantee, table_schema, table_name, privilege_type
  FROM (
    SELECT grantee, table_schema, table_name, privilege_type, arg_max(action, seq) AS last_action
    FROM (
      SELECT seq, action, grantee, table_schema, table_name,
             unnest(CASE WHEN privilege_type = 'ALL' AND table_name IS NULL THEN ['USAGE', 'CREATE']
                         WHEN privilege_type = 'ALL'
                           THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER']
                         ELSE [privilege_type] END) AS privilege_type
      FROM (
        SELECT seq, action, grantee, table_schema, table_name, privilege_type
        FROM grant_log
        WHERE table_name IS NULL OR table_name <> '*'
        UNION ALL
        SELECT g.seq, g.action, g.grantee, g.table_schema, c.table_name, g.privilege_type
        FROM grant_log AS g
        JOIN (SELECT DISTINCT table_schema, table_name FROM catalog_tables) AS c ON c.table_schema = g.table_schema
        WHERE g.table_name = '*'
      ) AS targets
    ) AS expanded
    GROUP BY grantee, table_schema, table_name, privilege_type
  ) AS decided
  WHERE last_action = 'GRANT'
)
SELECT r.request_id,
       CASE WHEN r.grantee IS NULL THEN false
            WHEN r.table_name IS NULL THEN EXISTS (
              SELECT 1 FROM held AS h
              WHERE h.grantee = r.grantee AND h.table_schema = r.table_schema
                AND h.table_name IS NULL AND h.privilege_type = r.privilege_type)
            ELSE EXISTS (
              SELECT 1 FROM held AS h
              WHERE h.grantee = r.grantee AND h.table_schema = r.table_schema
                AND h.table_name IS NULL AND h.privilege_type = 'USAGE')
             AND EXISTS (
              SELECT 1 FROM held AS h
              WHERE h.grantee = r.grantee AND h.table_schema = r.table_schema
                AND h.table_name = r.table_name AND h.privilege_type = r.privilege_type)
       END AS allowed
FROM access_requests AS r
