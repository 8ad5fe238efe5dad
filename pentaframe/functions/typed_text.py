"""Parse raw string columns into their declared data types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast the text to ``data_type``; null on failure. Accepts spreadsheet-style integers such as ``30.0``."""
    if isinstance(data_type, IntegralType):
        text = F.regexp_replace(text, r"(?<=[0-9])\.0*\s*\z", "")
    return text.try_cast(data_type)


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Check whether the text is non-null and non-blank but cannot be parsed as ``data_type``."""
    return (
        text.isNotNull() & parse_value(text, data_type).isNull() & (F.trim(text) != "")
    )


def parse_or_fail(text: Column, field: StructField) -> Column:
    """Parse the text as the field's type. A malformed value fails the job and is included in the error message."""
    message = F.concat(
        F.lit(f"Cannot read {field.name} as {field.dataType.simpleString()}: "), text
    )
    validation = F.when(is_malformed(text, field.dataType), F.raise_error(message))
    return validation.otherwise(parse_value(text, field.dataType)).alias(field.name)
