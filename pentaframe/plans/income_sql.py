"""DuckDB SQL queries for the income reports."""

CITY_INCOMES = """
city_incomes AS (
    SELECT state_name, city, count(*) AS areas,
           (sign(sum(median)) * ((200 * abs(sum(median)) + count(median)) // (2 * count(median))))::DOUBLE / 100
               AS median_income
    FROM income_areas GROUP BY state_name, city
)"""

INCOME_CITY_REPORT = f"""
WITH {CITY_INCOMES}, ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY median_income DESC NULLS LAST, state_name NULLS FIRST, city NULLS FIRST) AS rich,
        row_number() OVER (ORDER BY median_income NULLS FIRST, state_name NULLS FIRST, city NULLS FIRST) AS poor
    FROM city_incomes
)
SELECT state_name, city, areas, median_income,
       (CASE WHEN rich <= 5 THEN rich END)::INT AS richest_rank,
       (CASE WHEN poor <= 5 THEN poor END)::INT AS poorest_rank
FROM ranked
"""

ZIP_INCOME = """
SELECT city, zip_code, count(*) AS areas, avg(median) AS mean_income FROM income_areas GROUP BY city, zip_code
"""

SAME_NAME_CITY_PAIRS = f"""
WITH {CITY_INCOMES}
SELECT a.state_name, a.city, a.median_income, b.state_name AS match_state, b.median_income AS match_income
FROM city_incomes a LEFT JOIN city_incomes b ON a.city = b.city
"""

CITY_INCOME_REGROUPED = f"""
WITH {CITY_INCOMES}
SELECT a.state_name, a.city, a.median_income,
       count(b.city) AS namesakes, avg(b.median_income) AS namesake_income
FROM city_incomes a LEFT JOIN city_incomes b ON a.city = b.city
GROUP BY ALL
"""

CITY_INCOME_PREVIEW = f"""
WITH {CITY_INCOMES}
SELECT (row_number() OVER (ORDER BY state_name NULLS FIRST, city NULLS FIRST) - 1)::INT AS row_index,
       state_name, city, median_income
FROM city_incomes QUALIFY row_index < 200
"""
