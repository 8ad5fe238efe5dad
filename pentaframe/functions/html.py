"""Extract elements by tag and class from an HTML column, tolerating malformed markup."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pentaframe.functions.arrays import bind


def _opening_tag_pattern(tag: str, css_class: str) -> str:
    """Build a regex for an opening tag whose class is exactly ``css_class``, without the leading ``<``."""
    return rf'{tag}\s(?:[^<>]*?\s)??class="{re.escape(css_class)}"[^<>]*>'


def element_texts(html: Column, tag: str, css_class: str) -> Column:
    """Return each matching element's text up to the next tag, in document order."""
    return F.regexp_extract_all(
        html, F.lit(f"<{_opening_tag_pattern(tag, css_class)}([^<]*)")
    )


def first_element_text(html: Column, tag: str, css_class: str) -> Column:
    """Return the text of the first matching element, or null if there is none."""
    return F.get(element_texts(html, tag, css_class), 0)


def _tags_by_depth(fragments: Column) -> Column:
    """Return the (depth, position) of every tag, sorted so that each opening tag precedes its closing tag.

    Depth is derived from a tag's position and its rank among opening or closing tags, avoiding a running sum.
    """
    positions = F.sequence(F.lit(0), F.array_size(fragments) - 1)
    opening_tags = F.transform(
        F.filter(positions, lambda pos: ~fragments[pos].startswith("/")),
        lambda pos, rank: F.struct(
            (2 * rank + 1 - pos).alias("depth"), pos.alias("at")
        ),
    )
    closing_tags = F.transform(
        F.filter(positions, lambda pos: fragments[pos].startswith("/")),
        lambda pos, rank: F.struct((pos - 2 * rank).alias("depth"), pos.alias("at")),
    )
    return F.sort_array(F.concat(opening_tags, closing_tags))


def _element_spans(tags: Column) -> Column:
    """Return the (start, end) of every tag in document order; the end is null for an unmatched tag."""

    def to_span(tag: Column, index: Column) -> Column:
        next_tag = F.get(tags, index + 1)
        end = F.when(next_tag["depth"] == tag["depth"], next_tag["at"])
        return F.struct(tag["at"].alias("start"), end.alias("end"))

    return F.sort_array(F.transform(tags, to_span))


def _extract_markup(fragments: Column, span: Column, tag: str) -> Column:
    last_pos = F.coalesce(span["end"], F.array_size(fragments)) - 1
    markup = F.array_join(
        F.transform(F.sequence(span["start"], last_pos), lambda pos: fragments[pos]),
        "<",
    )
    return F.concat(
        F.lit("<"), markup, F.when(span["end"].isNull(), "").otherwise(f"</{tag}>")
    )


def extract_elements(html: Column, tag: str, css_class: str) -> Column:
    """Return the raw markup of each matching element, in document order.

    An element ends at its matching closing tag, accounting for nesting, or at the end of the page if unclosed.
    """
    opening_pattern = rf"\A{_opening_tag_pattern(tag, css_class)}"

    def extract_matches(fragments: Column) -> Column:
        spans = F.filter(
            bind(_tags_by_depth(fragments), _element_spans),
            lambda span: (span["start"] > 0)
            & fragments[span["start"]].rlike(opening_pattern),
        )
        return F.transform(spans, lambda span: _extract_markup(fragments, span, tag))

    return bind(F.split(html, rf"<(?={tag}[\s>]|/{tag}\s*>)"), extract_matches)
