"""Detect credentials and classify them as live or example values using corpus-wide owner counts.

A real key belongs to a single owner, even if it appears in many of their repositories. A value shared by
many owners is assumed to come from documentation or a test suite. The scan uses only DataFrame operations,
and counting owners shuffles only hashes, never the plaintext values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaframe.llm.steps import (
    join_skewed_aggregate,
    unpack_rows,
    row_key,
    materialize,
    pack_row,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret, matched left to right without overlap.

    Capture group ``group`` holds the secret and must end the match. Values shorter than ``min_length`` are ignored.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


# Matches of these patterns are always reported.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# These are reported only when classified as live: tokens with the documented prefixes of common services,
# JSON Web Tokens, HTTP bearer tokens, passwords in URLs and PEM private keys.
FURTHER_PATTERNS = (
    SecretPattern(
        "service",
        r"(?:gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretPattern(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretPattern("bearer", r"Bearer ([A-Za-z0-9+/_.=-]{20,})", 1),
    SecretPattern("url", r"://[^\s:/@]++:([^\s/@<>]{8,}+)(?=@)", 1),
    SecretPattern(
        "pem", r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})", 1
    ),
)

PATTERNS = BASE_PATTERNS + FURTHER_PATTERNS

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
REDACTIONS = {True: "<SECRET>", False: "<EXAMPLE>"}

# A value is an example if it meets the owner threshold, or has multiple owners and meets the repository threshold.
EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 50

# Common placeholder strings, and the minimum number of distinct characters expected in a generated key.
_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|123456789"
)
_MIN_DISTINCT_CHARACTERS = 5

_CHUNK_CHARACTERS = 1024


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return each match with its captured value and the text since the previous match, or null if none match."""
    regex = F.lit(pattern.regex)
    matches = F.arrays_zip(
        F.split(text, pattern.regex).alias("gap"),
        F.regexp_extract_all(text, regex, 0).alias("match"),
        F.regexp_extract_all(text, regex, pattern.group).alias("value"),
    )
    return F.when(text.rlike(pattern.regex), matches)


def _extract_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Return one row per matched value that meets the minimum length, with its offsets and hash."""
    value = F.col("found.value")
    text = F.col("text").cast("string")
    owner_repo = F.struct(
        F.col(owner).alias("owner"), F.col(repository).alias("repository")
    ).alias("holder")
    by_pattern = F.posexplode(
        F.array(*(_find_matches(text, pattern) for pattern in PATTERNS))
    ).alias("pattern", "matches")
    matches = docs.select(row_key(), owner_repo, by_pattern).select(
        "*", F.posexplode("matches").alias("number", "found")
    )
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    candidates = matches.filter(value.isNotNull()).select(
        "row_key",
        "holder",
        "pattern",
        "number",
        (F.length("found.gap") + F.length("found.match")).alias("advance"),
        F.length("found.match").alias("match_length"),
        F.length(value).alias("length"),
        (
            F.length(value)
            >= F.lit([pattern.min_length for pattern in PATTERNS])[F.col("pattern")]
        ).alias("counts"),
        F.unhex(F.sha2(value, 256)).alias("value_hash"),
        (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_WORDS)).alias(
            "looks_live"
        ),
    )
    match_window = Window.partitionBy("row_key", "holder", "pattern").orderBy("number")
    with_stop = candidates.distinct().withColumn(
        "stop", F.sum("advance").over(match_window)
    )
    start = (F.col("stop") - F.col("length")).alias("start")
    offset_cols = (
        (F.col("stop") - F.col("match_length")).alias("match_start"),
        start,
        "stop",
    )
    return with_stop.filter("counts").select(
        "row_key", "holder", "pattern", *offset_cols, "value_hash", "looks_live"
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, aggregating in stages to avoid skew on common values."""
    value_repos = candidates.select("value_hash", "holder").distinct()
    per_owner = value_repos.groupBy("value_hash", "holder.owner").count()
    return per_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _classify_candidates(
    docs: DataFrame, owner: str, repository: str, example_owners: int
) -> DataFrame:
    candidates = materialize(_extract_candidates(docs, owner, repository))
    n_owners = F.col("n_owners")
    is_base = F.col("pattern") < len(BASE_PATTERNS)
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (F.col("n_repositories") >= EXAMPLE_REPOSITORIES)
    )
    classified = join_skewed_aggregate(
        candidates, _count_owners_and_repositories(candidates), "value_hash"
    ).withColumns(
        {
            "kind": F.lit([pattern.kind for pattern in PATTERNS])[F.col("pattern")],
            "is_base": is_base,
            "verdict": F.when(is_example, EXAMPLE)
            .when(F.col("looks_live"), LIVE)
            .otherwise(PLACEHOLDER),
        }
    )
    return classified.filter(is_base | (F.col("verdict") == LIVE))


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset and then by pattern.

    A span covers the secret value, excluding any variable name. It has ``start`` and ``stop`` offsets in
    code points, ``pattern``, ``kind``, ``is_base``, the value's ``n_owners`` and ``n_repositories``, and a
    ``verdict``: example if widely shared, otherwise live if it looks generated, otherwise placeholder.
    The full match, including the variable name, runs from ``match_start`` to the same ``stop``.
    ``owner`` and ``repository`` are column names; null counts as one distinct value in each.

    Texts are never truncated, and a null text has no spans. Rows with a null id are kept. Duplicate rows
    are preserved in the output but do not increase the owner or repository counts.
    """
    span = F.struct(
        "start",
        "pattern",
        "stop",
        "kind",
        "is_base",
        "n_owners",
        "n_repositories",
        "verdict",
        "match_start",
    )
    findings_by_row = _classify_candidates(
        docs, owner, repository, example_owners
    ).groupBy("row_key")
    spans = findings_by_row.agg(F.sort_array(F.collect_set(span)).alias("spans"))
    joined = join_skewed_aggregate(docs.select(row_key()), spans, "row_key", "left")
    return joined.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _merge_redaction_spans(findings: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans into sorted ``cuts``, each with an ``is_live`` flag."""
    span_window = Window.partitionBy("row_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = findings.withColumn("is_apart", F.col("start") > prev_max_stop)
    grouped = flagged.withColumn(
        "cut", F.count_if("is_apart").over(span_window)
    ).groupBy("row_key", "cut")
    is_live = F.bool_or(F.col("verdict") == LIVE).alias("is_live")
    merged = grouped.agg(
        F.struct(
            F.min("start").alias("start"), F.max("stop").alias("stop"), is_live
        ).alias("span")
    )
    return merged.groupBy("row_key").agg(
        F.sort_array(F.collect_list("span")).alias("cuts")
    )


def _chunked_substring(chunks: Column, start: Column, stop: Column) -> Column:
    """Extract a substring from chunked text. Without chunking, each ``substring`` would rescan from the start."""
    first, last = (
        F.floor(offset / _CHUNK_CHARACTERS).cast("int") for offset in (start, stop)
    )
    enclosing_text = F.array_join(
        F.transform(F.sequence(first, last), lambda index: F.get(chunks, index)), ""
    )
    return F.substring(enclosing_text, start % _CHUNK_CHARACTERS + 1, stop - start)


def redact_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Redact the spans found by :func:`scan_secrets`, merging overlaps and preserving all rows and columns.

    Live secrets become ``<SECRET>``. Other spans are also redacted, as ``<EXAMPLE>``, because a widely
    leaked key looks like an example too. Texts without spans, including nulls, are unchanged.
    """
    spans, text = F.col("cuts"), F.col("row.text")

    def redact_segment(span: Column, index: Column) -> Column:
        prefix = _chunked_substring(
            F.col("pages"),
            F.coalesce(F.get(spans, index - 1)["stop"], F.lit(0)),
            span["start"],
        )
        return F.concat(
            prefix,
            F.when(span["is_live"], REDACTIONS[True]).otherwise(REDACTIONS[False]),
        )

    merged_spans = _merge_redaction_spans(
        _classify_candidates(docs, owner, repository, example_owners)
    )
    chunks = F.when(
        spans.isNotNull(),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}"), 0),
    )
    # Explode a single-element array so the optimizer does not recompute the chunks for every span.
    joined = join_skewed_aggregate(
        docs.select(row_key(), pack_row()), merged_spans, "row_key", "left"
    )
    joined = joined.withColumn("pages", F.explode(F.array(chunks)))
    tail = F.substr(text, F.element_at(spans, -1)["stop"] + 1)
    return unpack_rows(
        joined,
        F.coalesce(
            F.concat(F.array_join(F.transform(spans, redact_segment), ""), tail), text
        ),
    )
