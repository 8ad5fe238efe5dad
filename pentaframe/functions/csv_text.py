"""Parse CSV content in a string column into records and fields.

Unlike Spark's CSV reader, these expressions do not require all files to share a schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\n?"


def csv_records(content: Column) -> Column:
    """Split CSV content into non-blank records without line terminators. Quoted line breaks are preserved."""
    records = F.filter(
        F.regexp_extract_all(content, F.lit(_RECORD)),
        lambda record: record.rlike(r"\S"),
    )
    return F.transform(records, lambda record: F.regexp_replace(record, r"\r\z", ""))


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})")),
        _unquote_field,
    )
