"""Location and rating analytics for the restaurants in a review site's business data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaframe.functions.conditions import any_of
from pentaframe.functions.geo import BoundingBox, is_valid_coordinate
from pentaframe.operators.joins import lookup_join, repeat_rows

# A business is a restaurant if its categories contain one of these terms (case-sensitive).
RESTAURANT_TERMS = ("Restaurants", "Food")

# A business record is kept if at least one of these fields is populated.
BUSINESS_IDENTITY_FIELDS = ("state", "city", "business_id", "longitude", "latitude")

STAR_RATINGS = (1, 2, 3, 4, 5)


def drop_unidentified_businesses(businesses: DataFrame) -> DataFrame:
    """Drop records whose id and location fields are all null or NaN."""
    return businesses.dropna(thresh=1, subset=list(BUSINESS_IDENTITY_FIELDS))


def filter_categories(
    businesses: DataFrame, terms: Sequence[str] = RESTAURANT_TERMS
) -> DataFrame:
    """Return the businesses whose categories contain any of ``terms`` (restaurants by default)."""
    return businesses.filter(
        any_of(F.col("categories").contains(term) for term in terms)
    )


def is_rated() -> Column:
    """Return whether a review's rating is a whole number of stars from 1 to 5."""
    return F.col("stars").isin(*map(float, STAR_RATINGS))


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by ``review_id``, since the source feed contains duplicates."""
    return reviews.dropDuplicates(["review_id"])


def count_addresses_by_city(restaurants: DataFrame) -> DataFrame:
    """Count the ``restaurants`` with a non-null address per city name."""
    return restaurants.groupBy("city").agg(F.count("address").alias("restaurants"))


def get_restaurant_cities(businesses: DataFrame) -> DataFrame:
    """Return the distinct (``business_id``, ``city``) pairs for restaurants."""
    return (
        filter_categories(businesses)
        .select("business_id", "city")
        .dropna(subset="business_id")
        .distinct()
    )


def join_reviews(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review to every matching restaurant record, tolerating skew on ``business_id``."""
    review_details = reviews.select(
        "review_id",
        "business_id",
        "review_date",
        F.col("stars").alias("review_stars"),
        F.col("text").alias("review_text"),
    )
    detail_cols = ["business_id", "business_name", "city", "state", "stars"]
    # Collapse duplicate restaurant records for the join, then expand them again.
    joined = repeat_rows(
        lookup_join(
            review_details, restaurants.groupBy(*detail_cols).count(), "business_id"
        ),
        "count",
    )
    return joined.select(
        "review_id", *detail_cols, "review_date", "review_stars", "review_text"
    )


def flag_restaurant_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add an ``of_restaurant`` flag indicating whether the reviewed business is a restaurant."""
    restaurant_ids = (
        filter_categories(businesses)
        .select("business_id", F.lit(True).alias("of_restaurant"))
        .distinct()
    )
    return lookup_join(reviews, restaurant_ids, "business_id", "left").fillna(
        False, "of_restaurant"
    )


def filter_restaurant_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the deduplicated reviews of businesses listed as restaurants."""
    restaurant_ids = filter_categories(businesses).select("business_id").distinct()
    return deduplicate_reviews(
        lookup_join(reviews, restaurant_ids, "business_id", "left_semi")
    )


def aggregate_city_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the rated review count, reviewed restaurant count and mean rating per city name.

    Reviews are pre-aggregated per business so that popular restaurants do not skew the join.
    """
    rated_reviews = (
        reviews.filter(is_rated())
        .select("review_id", "business_id", "stars")
        .distinct()
    )
    per_business = rated_reviews.groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.sum("stars").alias("stars")
    )
    return (
        per_business.join(get_restaurant_cities(businesses), "business_id")
        .groupBy("city")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count("*").alias("reviewed_restaurants"),
            (F.sum("stars") / F.sum("reviews")).alias("mean_stars"),
        )
    )


def aggregate_restaurant_activity(
    businesses: DataFrame,
    reviews: DataFrame,
    checkins: DataFrame,
    tips: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Count reviews, check-ins, tips and tippers per restaurant, with mean rating and mean reviews per tipper.

    Each source is deduplicated and aggregated to one row per business before joining on ``business_id``,
    so neither popular restaurants nor duplicate records create a hot key.
    """
    ratings = deduplicate_reviews(
        reviews.select("review_id", "business_id", "stars")
    ).groupBy("business_id")
    times = F.explode(F.split("date", ",")).alias("time")
    visits = (
        checkins.select("business_id", times)
        .withColumn("time", F.trim("time"))
        .filter(F.col("time") != "")
    )
    tip_counts = (
        tips.select("business_id", "user_id", "date", "text")
        .distinct()
        .groupBy("business_id", "user_id")
        .count()
    )
    user_review_counts = users.groupBy("user_id").agg(
        F.max("review_count").alias("experience")
    )
    summaries = [
        ratings.agg(
            F.count("*").alias("review_count"),
            F.avg(F.when(is_rated(), F.col("stars"))).alias("mean_stars"),
        ),
        visits.distinct().groupBy("business_id").agg(F.count("*").alias("checkins")),
        lookup_join(tip_counts, user_review_counts, "user_id", "left")
        .groupBy("business_id")
        .agg(
            F.sum("count").alias("tips"),
            F.count("user_id").alias("tippers"),
            F.avg("experience").alias("tipper_mean_reviews"),
        ),
    ]
    report = filter_categories(businesses).select("business_id").dropna().distinct()
    for summary in summaries:
        report = report.join(summary, "business_id", "left")
    return report.fillna(0, ["review_count", "checkins", "tips", "tippers"])


def build_heatmap_points(restaurants: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return rated points within ``bbox``, plus a null-coordinate row for each rating found only outside it."""
    rated = restaurants.dropna(subset="stars").select("stars", "latitude", "longitude")
    in_bbox = bbox.contains(F.col("latitude"), F.col("longitude"))
    rating_counts = rated.groupBy("stars").agg(F.count_if(in_bbox).alias("points"))
    missing_ratings = rating_counts.filter(F.col("points") == 0).select("stars")
    return rated.filter(in_bbox).unionByName(missing_ratings, allowMissingColumns=True)


def build_heatmap_cells(restaurants: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count restaurants per grid cell and star rating, with each rating's share of the cell total."""
    counts = (
        restaurants.filter(
            F.col("stars").isNotNull()
            & is_valid_coordinate(F.col("latitude"), F.col("longitude"))
        )
        .groupBy(
            "stars",
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_column"),
        )
        .agg(F.count("*").alias("restaurants"))
    )
    # After aggregation, each window partition has only one row per star rating.
    cell_total = F.sum("restaurants").over(
        Window.partitionBy("cell_row", "cell_column")
    )
    return counts.withColumn("cell_share", F.col("restaurants") / cell_total)
