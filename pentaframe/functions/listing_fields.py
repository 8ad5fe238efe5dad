"""Extract property fields from the HTML of listing cards and detail pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pentaframe.functions.conditions import any_of
from pentaframe.functions.html import (
    element_texts,
    extract_elements,
    first_element_text,
)

# Host, search URLs and HTML markers of the listing site.
SITE_HOST = "www.homes.example"
SEARCH_BASE = f"https://{SITE_HOST}/homes/for_sale/"
SEARCH_SUFFIX = "-Chicago-IL"
CARD_CLASS = "zsg-photo-card-content zsg-aspect-ratio-content"
PRICE_CLASS = "zsg-photo-card-price"
INFO_CLASS = "zsg-photo-card-info"
ADDRESS_CLASS = "zsg-photo-card-address"
FACT_CLASS = "ds-body ds-home-fact-value"
STATUS_MARKER = 'class="zsg-icon-for-sale"></span>'
DETAIL_PATH = "/homedetails"

# Keywords that identify a foreclosure listing.
FORECLOSURE_WORDS = ("Foreclosure", "Foreclosed", "foreclosure")

# Unit designators in priority order, and the suffix that replaces the rest of the address for geocoding.
UNIT_MARKERS = ("APT", "#", "UNIT")
CITY_SUFFIX = "Chicago IL"

# Room counts and floor area appear on one line, within this many characters after the info class.
INFO_LENGTH = 200


def listing_cards(html: Column) -> Column:
    """Extract the markup of every listing card on a search page."""
    return extract_elements(html, "div", CARD_CLASS)


def classify_card(card: Column) -> Column:
    """Return ``kept`` for a regular sale, or the exclusion reason: ``foreclosure``, ``auction`` or ``no_price``."""
    return (
        F.when(any_of(card.contains(word) for word in FORECLOSURE_WORDS), "foreclosure")
        .when(card.contains(f"{STATUS_MARKER}Auction</span>"), "auction")
        .when(~card.contains(f'<span class="{PRICE_CLASS}"'), "no_price")
        .otherwise("kept")
    )


def _first_match(text: Column, pattern: str) -> Column:
    """Return the capture group of the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def _parse_number_or_zero(text: Column) -> Column:
    return F.coalesce(F.replace(text, F.lit(",")).try_cast("bigint"), F.lit(0))


def extract_price(card: Column) -> Column:
    """Extract the asking price in whole dollars, supporting ``$899K`` and ``$1.2M``; null if no number is found."""
    text = F.replace(first_element_text(card, "span", PRICE_CLASS), F.lit(","))
    amount = _first_match(text, r"([0-9]+(?:\.[0-9]+)?[KM]?)")
    # Casting scientific notation such as "1.15E6" to decimal scales and rounds exactly, unlike a double.
    scientific = F.replace(
        F.replace(amount, F.lit("K"), F.lit("E3")), F.lit("M"), F.lit("E6")
    )
    return scientific.try_cast("decimal(38, 0)").try_cast("bigint")


def extract_building(card: Column) -> Column:
    """Extract the building type (``House``, ``Condo`` or ``NA``) from the first three words of the sale status."""
    status = F.regexp_extract(card, rf"{STATUS_MARKER}((?:\s*+\S++){{0,3}})", 1)
    return (
        F.when(status.contains("House"), "House")
        .when(status.contains("Condo"), "Condo")
        .otherwise("NA")
    )


def _extract_card_info(card: Column) -> Column:
    return F.regexp_extract(card, rf"{INFO_CLASS}([^\n]{{0,{INFO_LENGTH}}})", 1)


def extract_beds(card: Column) -> Column:
    """Extract the bedroom count as a string, defaulting to ``Studio``."""
    return F.coalesce(
        _first_match(_extract_card_info(card), r"([0-9]+) bd"), F.lit("Studio")
    )


def extract_bathrooms(card: Column) -> Column:
    """Extract the bathroom count, including half baths; null if missing."""
    return _first_match(_extract_card_info(card), r"([0-9]+(?:\.[0-9]+)?) ba").cast(
        "double"
    )


def extract_sqft(card: Column) -> Column:
    """Extract the floor area in square feet; 0 if missing."""
    return _parse_number_or_zero(
        _first_match(_extract_card_info(card), r"([0-9][0-9,]*) sqft")
    )


def extract_address(card: Column) -> Column:
    """Extract the raw address; null if missing."""
    return first_element_text(card, "span", ADDRESS_CLASS)


def extract_href(card: Column, host: str = SITE_HOST) -> Column:
    """Return the host and path of the listing's detail page; null if the card has no such link."""
    return F.concat(F.lit(host), _first_match(card, f'href="({DETAIL_PATH}[^"]*)"'))


def extract_monthly_fee(html: Column) -> Column:
    """Extract the first monthly dollar amount from a detail page's home facts; 0 if there is none."""
    monthly_facts = F.filter(
        element_texts(html, "span", FACT_CLASS),
        lambda fact: fact.contains("/month") & fact.contains("$"),
    )
    return _parse_number_or_zero(
        F.regexp_extract(F.get(monthly_facts, 0), r"\$([0-9,]*)", 1)
    )


def clean_address(address: Column, suffix: str = CITY_SUFFIX) -> Column:
    """Normalize an address for geocoding. If it includes a unit, keep the street part and append ``suffix``."""
    candidates = [
        F.when(
            address.contains(marker),
            F.concat(F.substring_index(address, marker, 1), F.lit(suffix)),
        )
        for marker in UNIT_MARKERS
    ]
    return F.coalesce(*candidates, address)


def search_url(
    area: Column, page_no: Column, base: str = SEARCH_BASE, suffix: str = SEARCH_SUFFIX
) -> Column:
    """Build the URL for one page of an area's search results."""
    slug = F.translate(area, " ", "-")
    return F.concat(
        F.lit(base), slug, F.lit(f"{suffix}/"), page_no.cast("string"), F.lit("_p/")
    )


def strip_url_scheme(url: Column) -> Column:
    """Strip the HTTP(S) scheme so that the URL matches the links extracted from cards."""
    return F.regexp_replace(url, r"\Ahttps?://", "")
