-- Reference result over the raw tables (as_of 2025-01-01, times read as UTC).
-- Silver riders: ID and email present, registered by as_of, birthdate cleaned.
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
