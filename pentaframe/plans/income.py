"""Reports on household income."""

from pyspark.sql import DataFrame, SparkSession

from pentaframe.operators import income
from pentaframe.operators.ordering import top_k
from pentaframe.sources.catalog import read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint


def read_city_incomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``state_name``, ``city`` and ``median_income`` for each city."""
    return income.city_income(read_table(spark, input_dir, "income_areas")).drop(
        "areas"
    )


def income_city_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    extremes: int = 5
) -> DataFrame:
    """Report income by city and rank the top and bottom cities. Writes ``city_income``."""
    cities = checkpoint(
        income.city_income(read_table(spark, input_dir, "income_areas"))
    )
    return OutputFolder(spark, output_dir).write_table(
        income.rank_top_and_bottom_cities(cities, extremes), "city_income"
    )


def zip_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean income by city name and zip code."""
    return income.aggregate_income_by_zip_code(
        read_table(spark, input_dir, "income_areas")
    )


def same_name_city_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Self-join city incomes on city name to compare same-name cities across states."""
    return income.join_same_name_cities(checkpoint(read_city_incomes(spark, input_dir)))


def city_income_regrouped(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each city's income with the mean income of all cities that share its name."""
    return income.with_same_name_city_income(
        checkpoint(read_city_incomes(spark, input_dir))
    )


def city_income_preview(
    spark: SparkSession, input_dir: str, *, rows: int = 200
) -> DataFrame:
    """Return the first ``rows`` city incomes, ordered deterministically by state and city."""
    cities = read_city_incomes(spark, input_dir)
    return top_k(cities, income.CITY_KEY, rows, "row_index", start=0).select(
        "row_index", *cities.columns
    )


JOBS = (
    income_city_report,
    zip_income,
    same_name_city_pairs,
    city_income_regrouped,
    city_income_preview,
)
