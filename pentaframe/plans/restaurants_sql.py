"""DuckDB SQL equivalents of the feed line counts and restaurant reports."""

from pentaframe.plans.income_sql import CITY_INCOMES

RESTAURANTS = """
restaurants AS (
    SELECT * FROM businesses WHERE contains(categories, 'Restaurants') OR contains(categories, 'Food')
)"""

_IS_IDENTIFIED = """(
    coalesce(state, city, business_id) IS NOT NULL
    OR coalesce(NOT isnan(longitude), false) OR coalesce(NOT isnan(latitude), false)
)"""

# The check-in, tip and user feeds are parsed from the body column of landed_files.
REVIEW_FEEDS_LOAD = rf"""
WITH lines AS (
    SELECT folder AS feed, unnest(string_split(body, chr(10))) AS line
    FROM landed_files WHERE folder IN ('checkin', 'tip', 'user')
), records AS (
    SELECT feed, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line END AS record
    FROM lines WHERE regexp_matches(line, '[^\s\v]')
), outcomes AS (
    SELECT 'business' AS feed, if({_IS_IDENTIFIED}, 'loaded', 'dropped') AS outcome FROM businesses
    UNION ALL
    SELECT 'review', if(business_id IS NOT NULL OR NOT isnan(stars), 'loaded', 'dropped') FROM reviews
    UNION ALL
    SELECT feed, CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN feed = 'user' OR (record ->> 'business_id') IS NOT NULL THEN 'loaded'
        WHEN feed = 'tip' AND (record ->> 'user_id') IS NOT NULL THEN 'loaded'
        ELSE 'dropped' END
    FROM records
)
SELECT feed, count(outcome) AS line_count,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM (VALUES ('business'), ('review'), ('checkin'), ('tip'), ('user')) feeds(feed)
LEFT JOIN outcomes USING (feed)
GROUP BY feed
"""

BUSIEST_STATES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, state NULLS FIRST))::INT AS place,
       state, count(*) AS business_count
FROM businesses WHERE {_IS_IDENTIFIED} GROUP BY state QUALIFY place <= 50
"""

RESTAURANTS_VS_INCOME = f"""
WITH {CITY_INCOMES}, {RESTAURANTS},
counts AS (SELECT city, count(address) AS restaurants FROM restaurants GROUP BY city)
SELECT state_name, city, median_income, counts.restaurants,
       row_number() OVER (ORDER BY counts.restaurants, city, state_name NULLS FIRST) - 1 AS row_index
FROM city_incomes JOIN counts USING (city)
"""

CITY_RATINGS_VS_INCOME = f"""
WITH {CITY_INCOMES}, {RESTAURANTS}, city_reviews AS (
    SELECT DISTINCT city, review_id, business_id, reviews.stars
    FROM reviews JOIN restaurants USING (business_id) WHERE reviews.stars IN (1, 2, 3, 4, 5)
)
SELECT state_name, city, median_income, count(*) AS review_count,
       count(DISTINCT business_id) AS reviewed_restaurants, avg(stars) AS mean_stars
FROM city_incomes JOIN city_reviews USING (city) GROUP BY ALL
"""

RESTAURANT_REVIEWS = f"""
WITH {RESTAURANTS}
SELECT review_id, business_id, business_name, city, state, restaurants.stars,
       review_date, reviews.stars AS review_stars, text AS review_text
FROM restaurants JOIN reviews USING (business_id)
"""

RESTAURANT_RATING_HEATMAP = f"""
WITH {RESTAURANTS},
layers AS (SELECT DISTINCT stars FROM restaurants WHERE {_IS_IDENTIFIED} AND NOT isnan(stars)),
inside AS (
    SELECT stars, latitude, longitude FROM restaurants
    WHERE latitude > 35.80743 AND latitude < 36.70743 AND longitude > -115.56846 AND longitude < -114.76846
)
SELECT stars, latitude, longitude FROM layers LEFT JOIN inside USING (stars)
"""

RATING_HEATMAP_CELLS = f"""
WITH {RESTAURANTS}, cells AS (
    SELECT stars, floor(latitude * 64)::INT AS cell_row, floor(longitude * 64)::INT AS cell_column,
           count(*) AS restaurants
    FROM restaurants
    WHERE stars IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT isnan(latitude + longitude)
    GROUP BY ALL
)
SELECT *, restaurants / sum(restaurants) OVER (PARTITION BY cell_row, cell_column) AS cell_share FROM cells
"""

RESTAURANT_ACTIVITY_REPORT = rf"""
WITH {RESTAURANTS}, records AS (
    SELECT folder, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line END AS record,
           record ->> 'business_id' AS business_id, record ->> 'user_id' AS user_id
    FROM (SELECT folder, unnest(string_split(body, chr(10))) AS line FROM landed_files)
), ratings AS (
    SELECT business_id, count(*) AS review_count, avg(stars) FILTER (stars IN (1, 2, 3, 4, 5)) AS mean_stars
    FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) GROUP BY business_id
), visits AS (
    SELECT business_id, count(DISTINCT nullif(trim(piece, ' '), '')) AS checkins
    FROM (SELECT *, unnest(string_split(record ->> 'date', ',')) AS piece FROM records WHERE folder = 'checkin')
    GROUP BY business_id
), users AS (
    SELECT user_id, max(TRY_CAST(record ->> 'review_count' AS BIGINT)) AS experience
    FROM records WHERE folder = 'user' GROUP BY user_id
), tipped AS (
    SELECT business_id, user_id, count(DISTINCT ((record ->> 'date'), (record ->> 'text'))) AS tips
    FROM records WHERE folder = 'tip' GROUP BY business_id, user_id
), tipping AS (
    SELECT business_id, sum(tips)::BIGINT AS tips, count(user_id) AS tippers, avg(experience) AS tipper_mean_reviews
    FROM tipped LEFT JOIN users USING (user_id) GROUP BY business_id
)
SELECT business_id, coalesce(review_count, 0) AS review_count, mean_stars, coalesce(checkins, 0) AS checkins,
       coalesce(tips, 0) AS tips, coalesce(tippers, 0) AS tippers, tipper_mean_reviews
FROM (SELECT DISTINCT business_id FROM restaurants WHERE business_id IS NOT NULL)
LEFT JOIN ratings USING (business_id) LEFT JOIN visits USING (business_id) LEFT JOIN tipping USING (business_id)
"""
