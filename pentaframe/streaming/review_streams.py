"""Streaming counts of restaurant reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.operators.restaurants import (
    deduplicate_reviews,
    is_rated,
    get_restaurant_cities,
)
from pentaframe.sources.catalog import read_table
from pentaframe.sources.keyed_table import KeyedTable
from pentaframe.sources.output import OutputFolder
from pentaframe.streaming.runner import FILES_PER_BATCH, read_stream, run_stream
from pentaframe.workspace import cached, checkpoint


def review_stream_city_stars(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Keep ``city_stars``, the restaurant reviews per city and rating, current as ``reviews.json`` grows.

    Each batch is counted per business before it meets the restaurants, so a popular one is no burden.
    """
    output = OutputFolder(spark, output_dir)
    key_columns = ["city", "stars"]
    counts_table = KeyedTable(
        spark,
        output.claim("city_stars"),
        "city string, stars int, review_count bigint",
        key_columns,
    )
    cities = checkpoint(
        get_restaurant_cities(read_table(spark, input_dir, "businesses"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        business_counts = batch_df.groupBy("business_id", "stars").agg(
            F.count("*").alias("review_count")
        )
        with cached(business_counts):
            # Deduplication state is committed only once the whole batch is read, which a join may skip.
            business_counts.count()
            increments = business_counts.join(cities, "business_id").withColumn(
                "changed", F.lit(True)
            )
            totals = (
                increments.unionByName(
                    counts_table.read(before=batch_id), allowMissingColumns=True
                )
                .groupBy(*key_columns)
                .agg(
                    F.sum("review_count").alias("review_count"),
                    F.bool_or("changed").alias("changed"),
                )
            )
            counts_table.upsert(totals.filter("changed"), batch_id)

    rated_reviews = read_stream(
        spark, input_dir, "reviews", "json", files_per_batch
    ).filter(is_rated())
    reviews = deduplicate_reviews(
        rated_reviews.select("review_id", "business_id", F.col("stars").cast("int"))
    )
    run_stream(
        spark,
        reviews.writeStream.foreachBatch(process_batch),
        output,
        "city_stars",
        interval,
    )
    return counts_table.read()


JOBS = (review_stream_city_stars,)
