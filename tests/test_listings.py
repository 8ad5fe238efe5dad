"""Tests for listing field extraction, job output files and table upserts.

All markup in these tests is synthetic.
"""

import csv
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pentaframe.functions import listing_fields as fields
from pentaframe.plans import listings, listings_sql
from pentaframe.sources.csv_files import read_csv
from pentaframe.sources.keyed_table import KeyedTable
from tests.odd_tables import (
    card,
    make_detail_page_row,
    listing_pages,
    make_search_page_row,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    evaluate,
    collect_sorted_rows,
    split_rows_randomly,
    write_tables,
)


def assert_extracted_values(spark, extractor, cases: dict, render=str) -> None:
    assert evaluate(
        spark, extractor(F.col("x")), "x string", list(map(render, cases))
    ) == list(cases.values())


def test_extracts_price(spark):
    cases = {
        "$1,250,000": 1_250_000,
        "$1.15M": 1_150_000,
        "From $899K+": 899_000,
        "$2.5": 3,
        "$3 M": 3,
        "$--": None,
    }
    assert_extracted_values(
        spark,
        fields.extract_price,
        {**cases, "$" + "9" * 60: None},
        lambda price: card(price=price),
    )


def test_extracts_building_type(spark):
    cases = {
        "House for sale": "House",
        "New Condo": "Condo",
        "Townhouse for sale": "NA",
        "a b c House": "NA",
    }
    assert_extracted_values(
        spark, fields.extract_building, cases, lambda status: card(status=status)
    )


def test_extracts_beds_bathrooms_and_sqft(spark):
    def extract_room_fields(markup):
        return F.struct(
            fields.extract_beds(markup),
            fields.extract_bathrooms(markup),
            fields.extract_sqft(markup),
        )

    cases = {
        "12 bds 2.5 ba 1,200 sqft": ("12", 2.5, 1200),
        "Studio -- sqft": ("Studio", None, 0),
        "1 bd\n2 ba": ("1", None, 0),
    }
    assert_extracted_values(
        spark, extract_room_fields, cases, lambda info: card(info=info)
    )


def test_extracts_monthly_fee(spark):
    cases = {"$250/month": 250, "$1,200/month": 1200, "$--/month": 0, "$450": 0}
    assert_extracted_values(
        spark,
        fields.extract_monthly_fee,
        cases,
        lambda fee_text: make_detail_page_row(1, 1, fee_text)[-1],
    )


def test_clean_address_matches_unit_markers_in_priority_order(spark):
    cases = {
        "1 Elm St # 3 APT 2": "1 Elm St # 3 Chicago IL",
        "1 Elm UNIT 4 #5": "1 Elm UNIT 4 Chicago IL",
        "1 apt": "1 apt",
    }
    assert_extracted_values(spark, fields.clean_address, cases)


def test_map_csv_export_round_trips(spark, odd_dir, tmp_path):
    exported_df = listings.listing_map_export(spark, odd_dir, str(tmp_path)).drop(
        "row_index"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in exported_df.dtypes)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/listing_map.csv", schema).collect(),
        exported_df.collect(),
    )


def test_enrichment_writes_standard_csv_and_rejects_records_with_wrong_field_count(
    spark, odd_dir, tmp_path
):
    enriched_rows = listings.saved_listings_enrich(
        spark, odd_dir, str(tmp_path)
    ).collect()
    records = []
    for path in Path(tmp_path, "enriched_listings.csv").glob("part-*"):
        with path.open(newline="") as file:
            records += csv.DictReader(file)
    assert (
        " ".join(records[0])
        == "address building price beds bathrooms sqft href hoa input_string latitude longitude"
    )
    assert sorted(record["address"] for record in records) == sorted(
        row.address or "" for row in enriched_rows
    )
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected_records"), "record_no", "rejected_text"
    )
    assert rejected_rows == [(2, "too,short"), (4, "a,b,c,d,e,f,g,h")]


def test_late_arriving_page_updates_first_price_but_not_current_price(spark, tmp_path):
    for page_id, hour, price in ((1, 5, "$200"), (2, 1, "$100")):
        input_dir = write_tables(
            tmp_path / str(page_id),
            listing_pages=[make_search_page_row(page_id, card(price), hour=hour)],
        )
        listings_df = listings.listing_table_upsert(
            spark, input_dir, str(tmp_path / "out")
        )
    assert collect_sorted_rows(
        listings_df, "page_id", "price", "first_price", "sightings"
    ) == [(1, 200, 100, 2)]


def test_upsert_handles_replayed_overlapping_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    first, second, third = split_rows_randomly(listing_pages(), 3)
    batches = [first, second, third + first]
    batch_dirs = [
        write_tables(tmp_path / str(batch_no), listing_pages=pages)
        for batch_no, pages in enumerate(batches)
    ]
    output_dir = str(tmp_path / "out")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    listings.listing_table_upsert(spark, batch_dirs[0], output_dir)
    with patch.object(KeyedTable, "upsert", upsert_then_fail), pytest.raises(
        InterruptedError
    ):
        listings.listing_table_upsert(spark, batch_dirs[1], output_dir)
    for batch_dir in (batch_dirs[2], batch_dirs[1], batch_dirs[1]):
        listings_df = listings.listing_table_upsert(spark, batch_dir, output_dir)
    assert_matches_sql(listings_df, listings_sql.LISTING_TABLE_UPSERT, odd_dir)
