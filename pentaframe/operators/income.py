"""Aggregate household income by city and by zip code.

All joins run after areas have been aggregated to cities, so each city name has at most one row per
state, regardless of how many areas share it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.numbers import rounded_ratio
from pentaframe.operators.ordering import top_k

CITY_KEY = ("state_name", "city")


def city_income(areas: DataFrame) -> DataFrame:
    """Count ``areas`` and average their median incomes per state and city, rounded to the cent."""
    return areas.groupBy(*CITY_KEY).agg(
        F.count("*").alias("areas"),
        rounded_ratio(F.sum("median"), F.count("median")).alias("median_income"),
    )


def aggregate_income_by_zip_code(areas: DataFrame) -> DataFrame:
    """Count ``areas`` and average their median incomes per city name and zip code."""
    return areas.groupBy("city", "zip_code").agg(
        F.count("*").alias("areas"), F.avg("median").alias("mean_income")
    )


def rank_top_and_bottom_cities(cities: DataFrame, k: int) -> DataFrame:
    """Add ``richest_rank`` and ``poorest_rank`` for the top and bottom ``k`` cities by income.

    Null incomes are treated as the lowest. Ties are broken by state and city name.
    """
    sort_orders = {
        "richest_rank": F.desc_nulls_last("median_income"),
        "poorest_rank": F.asc_nulls_first("median_income"),
    }
    # A struct join key makes the join null-safe.
    ranked = keyed = cities.withColumn("_key", F.struct(*CITY_KEY))
    for rank_col, income_order in sort_orders.items():
        ranks = top_k(keyed, [income_order, *CITY_KEY], k, rank_col).select(
            "_key", rank_col
        )
        ranked = ranked.join(F.broadcast(ranks), "_key", "left")
    return ranked.drop("_key")


def join_same_name_cities(cities: DataFrame) -> DataFrame:
    """Self-join cities on name across all states, including each city's match with itself."""
    matches = cities.select(
        "city",
        F.col("state_name").alias("match_state"),
        F.col("median_income").alias("match_income"),
    )
    return cities.join(matches, "city", "left").select(
        *cities.columns, "match_state", "match_income"
    )


def with_same_name_city_income(cities: DataFrame) -> DataFrame:
    """Add the count and mean income of cities with the same name, avoiding a pairwise self-join."""
    stats_by_name = cities.groupBy("city").agg(
        F.count("*").alias("namesakes"), F.avg("median_income").alias("namesake_income")
    )
    return cities.join(stats_by_name, "city", "left").select(
        *cities.columns,
        F.coalesce("namesakes", F.lit(0)).alias("namesakes"),
        "namesake_income"
    )
