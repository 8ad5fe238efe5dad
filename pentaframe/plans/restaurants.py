"""Review site feed ingestion and restaurant reporting jobs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.functions.geo import BoundingBox
from pentaframe.operators import feeds, restaurants
from pentaframe.operators.ordering import top_k, with_row_index
from pentaframe.plans.income import read_city_incomes
from pentaframe.sources.catalog import SCHEMAS, find_input, read_landed, read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.sources.raw_files import read_lines
from pentaframe.workspace import cached, run_concurrently

LAS_VEGAS_BOUNDS = BoundingBox(
    south=35.80743, north=36.70743, west=-115.56846, east=-114.76846
)


def _load_feed(
    spark: SparkSession, input_dir: str, output: OutputFolder, feed: feeds.Feed
) -> DataFrame:
    """Load one feed and return a single row of line counts by outcome, computed from the written tables."""
    _, path = find_input(spark, input_dir, [f"{feed.table}.json"])
    is_loaded = F.col("outcome") == feeds.LOADED
    with cached(feeds.classify_lines(read_lines(spark, path), feed)) as classified:
        records = output.write_table(
            classified.filter(is_loaded).select("record.*"), f"{feed.table}.parquet"
        )
        rejected = classified.filter(~is_loaded).select("outcome", "line")
        quarantined = output.write_table(rejected, f"set_aside/feed={feed.name}")
    outcomes = records.select(F.lit(feeds.LOADED).alias("outcome")).union(
        quarantined.select("outcome")
    )
    return outcomes.agg(
        F.lit(feed.name).alias("feed"),
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in feeds.OUTCOMES
        ),
    )


def review_feeds_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five JSON Lines feeds into tables and return each feed's line counts by outcome.

    Each ``<table>.json`` is converted to ``<table>.parquet``, so the output directory can be used as input to
    the other jobs. Malformed lines and records without any identifying field are quarantined in ``set_aside``.
    """
    output = OutputFolder(spark, output_dir)
    counts = run_concurrently(
        spark, partial(_load_feed, spark, input_dir, output), feeds.FEEDS
    )
    return output.write_table(reduce(DataFrame.union, counts), "line_counts")


def _read_restaurants(spark: SparkSession, input_dir: str) -> DataFrame:
    return restaurants.filter_categories(read_table(spark, input_dir, "businesses"))


def busiest_states(
    spark: SparkSession, input_dir: str, *, states: int = 50
) -> DataFrame:
    """List the states with the most businesses."""
    businesses = restaurants.drop_unidentified_businesses(
        read_table(spark, input_dir, "businesses")
    )
    counts = businesses.groupBy("state").agg(F.count("*").alias("business_count"))
    return top_k(counts, [F.desc("business_count"), "state"], states).select(
        "place", *counts.columns
    )


def restaurants_vs_income(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join city incomes with restaurant counts and index the rows by ascending count.

    The two sources format states differently, so the join key is the city name only and cities with the
    same name share one count. Writes ``restaurants_vs_income``.
    """
    cities = read_city_incomes(spark, input_dir)
    counts = restaurants.count_addresses_by_city(_read_restaurants(spark, input_dir))
    joined = cities.join(counts, "city").select(*cities.columns, "restaurants")
    report = with_row_index(joined, ["restaurants", "city", "state_name"])
    return OutputFolder(spark, output_dir).write_table(report, "restaurants_vs_income")


def city_ratings_vs_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each city's income with its restaurant review count and mean star rating."""
    cities = read_city_incomes(spark, input_dir)
    ratings = restaurants.aggregate_city_ratings(
        read_table(spark, input_dir, "reviews"),
        read_table(spark, input_dir, "businesses"),
    )
    return cities.join(ratings, "city").select(
        *cities.columns, *ratings.drop("city").columns
    )


def restaurant_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join restaurant reviews with restaurant details. Writes ``restaurant_reviews``."""
    reviews = read_table(spark, input_dir, "reviews")
    joined = restaurants.join_reviews(_read_restaurants(spark, input_dir), reviews)
    return OutputFolder(spark, output_dir).write_table(joined, "restaurant_reviews")


def _read_feed(spark: SparkSession, input_dir: str, feed: feeds.Feed) -> DataFrame:
    """Read a feed from the table written by :func:`review_feeds_load`, falling back to its raw landed files."""
    try:
        _, path = find_input(spark, input_dir, [f"{feed.table}.parquet"])
    except FileNotFoundError:
        lines = read_landed(spark, input_dir, feed.name).select(
            F.explode(F.split("body", "\n")).alias("line")
        )
        return (
            feeds.classify_lines(lines, feed)
            .filter(F.col("outcome") == feeds.LOADED)
            .select("record.*")
        )
    return spark.read.schema(feed.schema).parquet(path)


def restaurant_activity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate all five feeds per restaurant: reviews, check-ins, tips and tip authors' mean review count."""
    businesses, reviews = (
        read_table(spark, input_dir, name) for name in ("businesses", "reviews")
    )
    additional_feeds = {
        feed.table: _read_feed(spark, input_dir, feed)
        for feed in feeds.FEEDS
        if feed.table not in SCHEMAS
    }
    return restaurants.aggregate_restaurant_activity(
        businesses, reviews, **additional_feeds
    )


def restaurant_rating_heatmap(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    box: Sequence[float] = LAS_VEGAS_BOUNDS,
) -> DataFrame:
    """Build one heatmap layer per star rating for restaurants in a bounding box. Writes ``heatmap_layers``.

    ``box`` specifies the bounds as ``(south, north, west, east)``.
    """
    layers = restaurants.build_heatmap_points(
        restaurants.drop_unidentified_businesses(_read_restaurants(spark, input_dir)),
        BoundingBox(*box),
    )
    return OutputFolder(spark, output_dir).write_table(layers, "heatmap_layers")


def rating_heatmap_cells(
    spark: SparkSession, input_dir: str, *, cells_per_degree: int = 64
) -> DataFrame:
    """Count restaurants across all cities by grid cell and star rating for heatmap rendering."""
    return restaurants.build_heatmap_cells(
        _read_restaurants(spark, input_dir), cells_per_degree
    )


JOBS = (
    review_feeds_load,
    busiest_states,
    restaurants_vs_income,
    city_ratings_vs_income,
    restaurant_reviews,
    restaurant_activity_report,
    restaurant_rating_heatmap,
    rating_heatmap_cells,
)
