-- Reference result over the raw tables (as_of 2025-01-01, times read as UTC).
-- Silver cities: ID present, values unchanged.
SELECT city_id, city_name, region, country FROM cities WHERE city_id IS NOT NULL
