"""Classify lines from a review site's JSON feeds as loaded, dropped or malformed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from pentaframe.functions.json_text import parse_object
from pentaframe.functions.numbers import nan_to_null
from pentaframe.operators.restaurants import BUSINESS_IDENTITY_FIELDS
from pentaframe.sources.catalog import SCHEMAS

MALFORMED, DROPPED, LOADED = OUTCOMES = ("malformed", "dropped", "loaded")


class Feed(NamedTuple):
    """A feed's name, target table and schema. If ``identity`` lists fields, records need at least one of them."""

    name: str
    table: str
    schema: str
    identity: tuple[str, ...] = ()


_TIP_SCHEMA = "business_id string, user_id string, date string, text string"
FEEDS = (
    Feed("business", "businesses", SCHEMAS["businesses"], BUSINESS_IDENTITY_FIELDS),
    Feed("review", "reviews", SCHEMAS["reviews"], ("stars", "business_id")),
    Feed("checkin", "checkins", "business_id string, date string", ("business_id",)),
    Feed("tip", "tips", _TIP_SCHEMA, ("business_id", "user_id")),
    Feed("user", "users", "user_id string, name string, review_count bigint"),
)


def classify_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse non-blank lines into ``record`` and ``outcome``, keeping the raw ``line`` only for rejected rows."""
    record = F.col("record")
    schema = StructType.fromDDL(feed.schema)
    has_identity = F.lit(not feed.identity)
    for name in feed.identity:
        value = (
            nan_to_null(record[name])
            if schema[name].dataType == DoubleType()
            else record[name]
        )
        has_identity |= value.isNotNull()
    outcome = (
        F.when(record.isNull(), MALFORMED).when(has_identity, LOADED).otherwise(DROPPED)
    )
    return (
        lines.filter(F.col("line").rlike(r"\S"))
        .select("line", parse_object(F.col("line"), feed.schema).alias("record"))
        .withColumn("outcome", outcome)
        .withColumn("line", F.when(F.col("outcome") != LOADED, F.col("line")))
    )
