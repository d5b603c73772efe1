-- Reference result over the raw tables (as_of 2025-01-01, times read as UTC).
-- Count and share of riders on an out-of-scope plan.
WITH users AS (
  SELECT user_id,
         CASE WHEN birth < DATE '1925-01-01' OR birth > DATE '2025-01-01' OR birth > reg THEN NULL ELSE birth END AS birthdate,
         reg AS registration_date, subscription_id
  FROM (
    SELECT user_id, subscription_id,
           CASE WHEN regexp_matches(registration_date, '^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') THEN try_cast(substr(registration_date, 1, 10) AS DATE) END AS reg,
           CASE WHEN regexp_matches(birthdate, '^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') THEN try_cast(substr(birthdate, 1, 10) AS DATE) END AS birth
    FROM user_accounts
    WHERE user_id IS NOT NULL AND email IS NOT NULL
  ) AS typed
  WHERE reg <= DATE '2025-01-01'
), plans AS (
  SELECT lower(subscription_id) AS subscription_id, sub_name, country_scope
  FROM subscriptions
  WHERE subscription_id IS NOT NULL
), out_of_scope AS (
  SELECT * FROM users AS u
  WHERE EXISTS (
    SELECT 1 FROM plans AS p
    WHERE p.subscription_id = u.subscription_id
      AND p.country_scope IS NOT NULL AND p.country_scope NOT IN ('France')
  )
)
SELECT (SELECT count(*) FROM out_of_scope) AS out_of_scope_users,
       (SELECT count(*) FROM users) AS total_users,
       CASE WHEN (SELECT count(*) FROM users) = 0 THEN NULL
            ELSE 100.0 * (SELECT count(*) FROM out_of_scope) / (SELECT count(*) FROM users) END AS share_pct
