"""Strict parsing of JSON objects in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pentaframe.functions.arrays import bind

_END_FIELD = "_end_of_text"


def parse_object(text: Column, schema: str) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one complete JSON object.

    Unknown fields are ignored, and fields of the wrong type become null. ``from_json`` stops after the
    first value and would accept trailing content, so the text is wrapped in an array with a sentinel
    that the parser reaches only after a well-formed object.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_FIELD}":true}}]')),
        f"array<struct<{schema}, {_END_FIELD} boolean>>",
        {"allowSingleQuotes": "false"},
    )
    return bind(
        parsed,
        lambda values: F.when(
            F.get(values, 1)[_END_FIELD], F.get(values, 0).dropFields(_END_FIELD)
        ),
    )
