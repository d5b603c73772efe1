-- Reference result over the raw tables (as_of 2025-01-01, times read as UTC).
-- Silver bikes: ID present, commissioning date typed.
SELECT bike_id, bike_type, model_name, CASE WHEN regexp_matches(commissioning_date, '^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') THEN try_cast(substr(commissioning_date, 1, 10) AS DATE) END AS commissioning_date, status
FROM bikes
WHERE bike_id IS NOT NULL
