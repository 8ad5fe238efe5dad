"""DuckDB SQL queries for extracting and enriching listings."""

from pentaframe.functions.geo import ECCENTRICITY, GRID_RADIUS, KRUGER_COEFFICIENTS

FIELDS = "address, building, price, beds, bathrooms, sqft, href"

_CARDS = r"""
page_pieces AS (
    SELECT page_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
    FROM (
        SELECT page_id,
               string_split(regexp_replace(html, '(<div[\s>]|</div\s*>)', chr(1) || '\1', 'g'), chr(1)) AS pieces
        FROM listing_pages WHERE kind = 'search'
    )
), tags AS (
    SELECT *, sum(if(piece LIKE '</div%', -1, 1)) OVER (PARTITION BY page_id ORDER BY place) AS depth
    FROM page_pieces WHERE place > 1
), card_spans AS (
    SELECT opening.page_id, opening.place AS start, min(closing.place) AS stop
    FROM tags opening
    LEFT JOIN tags closing
        ON closing.page_id = opening.page_id AND closing.place > opening.place
        AND closing.depth = opening.depth - 1
    WHERE regexp_matches(
        opening.piece, '^<div\s([^<>]*\s)?class="zsg-photo-card-content zsg-aspect-ratio-content"[^<>]*>')
    GROUP BY ALL
), card_markup AS (
    SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY start))::INT AS card_no,
           string_agg(piece, '' ORDER BY place) AS card
    FROM card_spans JOIN tags USING (page_id)
    WHERE place >= start AND place < coalesce(stop, place + 1)
    GROUP BY page_id, start
), cards AS (
    SELECT *, CASE
        WHEN regexp_matches(card, 'Foreclosure|Foreclosed|foreclosure') THEN 'foreclosure'
        WHEN contains(card, 'class="zsg-icon-for-sale"></span>Auction</span>') THEN 'auction'
        WHEN NOT contains(card, '<span class="zsg-photo-card-price"') THEN 'no_price'
        ELSE 'kept' END AS verdict
    FROM card_markup
)"""

RECORDS = rf"""{_CARDS}, snippets AS (
    SELECT page_id, card_no,
        regexp_extract(
            replace(regexp_extract(card, '<span[^<>]*\sclass="zsg-photo-card-price"[^<>]*>([^<]*)', 1), ',', ''),
            '([0-9]+(?:\.[0-9]+)?)([KM]?)', ['number', 'unit']) AS amount,
        regexp_extract(card, 'class="zsg-icon-for-sale"></span>(\s*\S*\s*\S*\s*\S*)', 1) AS status,
        regexp_extract(card, 'zsg-photo-card-info([^\n]*)', 1)[:200] AS info,
        regexp_extract_all(card, '<span[^<>]*\sclass="zsg-photo-card-address"[^<>]*>([^<]*)', 1)[1] AS address,
        'www.homes.example' || regexp_extract_all(card, 'href="(/homedetails[^"]*)"', 1)[1] AS href
    FROM cards WHERE verdict = 'kept'
), records AS (
    SELECT page_id, card_no, address, href,
        CASE WHEN status LIKE '%House%' THEN 'House' WHEN status LIKE '%Condo%' THEN 'Condo' ELSE 'NA' END
            AS building,
        TRY_CAST(round(TRY_CAST(amount.number AS DECIMAL(30, 10))
            * CASE amount.unit WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) AS BIGINT) AS price,
        coalesce(nullif(regexp_extract(info, '([0-9]+) bd', 1), ''), 'Studio') AS beds,
        TRY_CAST(regexp_extract(info, '([0-9]+(\.[0-9]+)?) ba', 1) AS DOUBLE) AS bathrooms,
        coalesce(TRY_CAST(replace(regexp_extract(info, '([0-9][0-9,]*) sqft', 1), ',', '') AS BIGINT), 0) AS sqft,
        sqft <> 0 AND building <> 'NA' AND address IS DISTINCT FROM '(undisclosed Address), Chicago, IL'
            AS is_valid
    FROM snippets
)"""

_LISTINGS = f"""{RECORDS}, listings AS (
    SELECT row_number() OVER (ORDER BY min([page_id, card_no])) - 1 AS row_index, {FIELDS}
    FROM records WHERE is_valid GROUP BY {FIELDS}
)"""

_INPUT_STRING = """CASE
    WHEN contains(address, 'APT') THEN split_part(address, 'APT', 1) || 'Chicago IL'
    WHEN contains(address, '#') THEN split_part(address, '#', 1) || 'Chicago IL'
    WHEN contains(address, 'UNIT') THEN split_part(address, 'UNIT', 1) || 'Chicago IL'
    ELSE address END"""

_FEES = r"""
detail_pages AS (
    SELECT regexp_replace(url, '^https?://', '') AS href, page_id,
           list_filter(
               regexp_extract_all(html, '<span[^<>]*\sclass="ds-body ds-home-fact-value"[^<>]*>([^<]*)', 1),
               lambda fact: contains(fact, '/month') AND contains(fact, '$'))[1] AS fact
    FROM listing_pages WHERE kind = 'detail' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC, page_id DESC) = 1
), fees AS (
    SELECT href, page_id,
           coalesce(TRY_CAST(replace(regexp_extract(fact, '\$([0-9,]*)', 1), ',', '') AS BIGINT), 0) AS fee
    FROM detail_pages
)"""

_LATEST_GEOCODES = """
places AS (
    SELECT * FROM geocodes WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY input_string)
)"""

_EASTING_SERIES = " + ".join(
    f"{coeff:.17e} * cos({k} * xi) * sinh({k} * eta)"
    for k, coeff in KRUGER_COEFFICIENTS.items()
)
_NORTHING_SERIES = " + ".join(
    f"{coeff:.17e} * sin({k} * xi) * cosh({k} * eta)"
    for k, coeff in KRUGER_COEFFICIENTS.items()
)
_UTM_POINTS = f"""
zoned AS (
    SELECT lookup_id, latitude AS lat, if(longitude = 180, -180, longitude) AS lon,
        (CASE WHEN lat >= 56 AND lat < 64 AND lon >= 3 AND lon < 12 THEN 32
              WHEN lat >= 72 AND lon >= 0 AND lon < 42
              THEN CASE WHEN lon < 9 THEN 31 WHEN lon < 21 THEN 33 WHEN lon < 33 THEN 35 ELSE 37 END
              ELSE floor((lon + 180) / 6) + 1 END)::INT AS zone_number
    FROM geocodes
    WHERE latitude BETWEEN -80 AND 84 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude + longitude)
), conformal AS (
    SELECT *, sin(radians(lat)) AS sine, radians(lon - (6 * zone_number - 183)) AS turn,
           sinh(atanh(sine) - {ECCENTRICITY:.17e} * atanh({ECCENTRICITY:.17e} * sine)) AS slope,
           atan(slope / cos(turn)) AS xi, atanh(sin(turn) / sqrt(1 + slope * slope)) AS eta
    FROM zoned
), utm_points AS (
    SELECT lookup_id, 500000 + {GRID_RADIUS:.17e} * (eta + {_EASTING_SERIES}) AS easting,
           if(lat < 0, 10000000, 0) + {GRID_RADIUS:.17e} * (xi + {_NORTHING_SERIES}) AS northing,
           zone_number, 'CDEFGHJKLMNPQRSTUVWXX'[floor((lat + 80) / 8)::INT + 1] AS zone_letter
    FROM conformal
)"""

_CSV_FIELD = r'(?:"(?:[^"]|"")*")?[^,\n]*'
_SAVED_RECORDS = rf"""
saved_files AS (
    SELECT file_id, list_filter(
        regexp_extract_all(body, '{_CSV_FIELD}(?:,{_CSV_FIELD})*'), lambda line: regexp_matches(line, '\S')
    ) AS lines
    FROM landed_files WHERE folder = 'listings'
), saved_lines AS (
    SELECT file_id, record_no::INT AS record_no, list_transform(
        regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',({_CSV_FIELD})', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM (SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM saved_files)
), saved AS (
    SELECT file_id, record_no,
           fields[list_position(names, 'Address')] AS address,
           fields[list_position(names, 'Building')] AS building,
           fields[list_position(names, 'Price')] AS price,
           fields[list_position(names, 'Beds')] AS beds,
           fields[list_position(names, 'Bathrooms')] AS bathrooms,
           fields[list_position(names, 'Sqrft')] AS sqft,
           fields[list_position(names, 'href')] AS href
    FROM saved_lines JOIN (SELECT file_id, fields AS names FROM saved_lines WHERE record_no = 0) USING (file_id)
    WHERE record_no > 0 AND len(fields) = len(names)
)"""

SEARCH_URL_GRID = """
WITH grid AS (
    SELECT DISTINCT area, page_no,
           'https://www.homes.example/homes/for_sale/' || replace(area, ' ', '-')
               || '-Chicago-IL/' || page_no || '_p/' AS url
    FROM (SELECT area, unnest([8, 9, 10]) AS page_no FROM listing_pages WHERE kind = 'search')
    WHERE area IS NOT NULL
)
SELECT grid.area, page_no, url, count(page_id) AS attempts,
       coalesce(bool_or(http_status = 200), false) AS is_stored
FROM grid LEFT JOIN listing_pages USING (url) GROUP BY ALL
"""

LISTING_CARD_SCREENING = f"WITH {_CARDS} SELECT page_id, card_no, verdict FROM cards"

LISTING_CARD_OFFERS = (
    f"WITH {RECORDS} SELECT page_id, card_no, price, building FROM records"
)

LISTING_CARD_ROOMS = (
    f"WITH {RECORDS} SELECT page_id, card_no, beds, bathrooms, sqft FROM records"
)

LISTING_CARD_ADDRESSES = f"""
WITH {RECORDS} SELECT page_id, card_no, address, href, {_INPUT_STRING} AS input_string FROM records
"""

DETAIL_PAGE_FEES = f"WITH {_FEES} SELECT * FROM fees"

LISTING_DUPLICATE_COUNTS = f"""
WITH {RECORDS}
SELECT area, count(DISTINCT page_id) AS page_count, count(card) AS cards, count(is_valid) AS kept_cards,
       count(DISTINCT ({FIELDS})) FILTER (is_valid IS NOT NULL) AS distinct_records,
       count(DISTINCT ({FIELDS})) FILTER (is_valid) AS valid_records
FROM listing_pages LEFT JOIN cards USING (page_id) LEFT JOIN records USING (page_id, card_no)
WHERE kind = 'search' GROUP BY area
"""

LISTING_TABLE_BUILD = f"WITH {_LISTINGS} SELECT *, 0::BIGINT AS hoa FROM listings"

LISTING_LOOKUP_BACKLOG = f"""
WITH {_LISTINGS}, {_FEES}, {_LATEST_GEOCODES}, requests AS (
    SELECT 'detail' AS kind, href AS request FROM listings ANTI JOIN fees USING (href)
    UNION ALL
    SELECT 'geocode', input_string
    FROM (SELECT {_INPUT_STRING} AS input_string FROM listings) ANTI JOIN places USING (input_string)
)
SELECT kind, request, count(*) AS listings FROM requests WHERE request IS NOT NULL GROUP BY ALL
"""

LISTING_MAP_EXPORT = f"""
WITH {_LISTINGS}, {_FEES}, {_LATEST_GEOCODES}, {_UTM_POINTS}
SELECT row_index, address, price, href, coalesce(fee, 0) AS hoa, input_string, latitude, longitude,
       easting, northing, zone_number, zone_letter
FROM (SELECT *, {_INPUT_STRING} AS input_string FROM listings)
LEFT JOIN fees USING (href) LEFT JOIN places USING (input_string) LEFT JOIN utm_points USING (lookup_id)
"""

GEOCODE_UTM_POINTS = f"""
WITH {_UTM_POINTS}
SELECT lookup_id, easting, northing, zone_number, zone_letter FROM geocodes LEFT JOIN utm_points USING (lookup_id)
"""

SAVED_LISTINGS_UNION = f"""
WITH {_SAVED_RECORDS}
SELECT row_number() OVER (ORDER BY min([file_id, record_no])) - 1 AS row_index, {FIELDS}, count(*) AS copies
FROM saved GROUP BY {FIELDS}
"""

SAVED_LISTINGS_ENRICH = f"""
WITH {_SAVED_RECORDS}, {_FEES}, {_LATEST_GEOCODES}
SELECT file_id, record_no, address, href,
       CASE WHEN regexp_full_match(price, '[0-9]+') THEN TRY_CAST(price AS BIGINT) END AS price,
       coalesce(fee, 0) AS hoa, input_string, latitude, longitude
FROM (SELECT *, {_INPUT_STRING} AS input_string FROM saved)
LEFT JOIN fees USING (href) LEFT JOIN places USING (input_string)
"""

LISTING_TABLE_UPSERT = f"""
WITH {RECORDS}
SELECT href, page_id, address, building, price, beds, bathrooms, sqft,
       first_value(price) OVER by_time AS first_price, count(*) OVER (PARTITION BY href) AS sightings
FROM records JOIN listing_pages USING (page_id) WHERE is_valid AND href IS NOT NULL
WINDOW by_time AS (PARTITION BY href ORDER BY fetched_at, page_id, card_no)
QUALIFY row_number() OVER by_time = sightings
"""

AREA_PRICE_REPORT = f"""
WITH latest AS MATERIALIZED ({LISTING_TABLE_UPSERT}), stated_fees AS MATERIALIZED ({DETAIL_PAGE_FEES})
SELECT area, building, count(*) AS homes, count(price) AS priced_homes, median(price::DOUBLE) AS median_price,
       median(price / sqft) AS median_price_per_sqft, count(*) FILTER (fee > 0) AS fee_homes,
       median(fee::DOUBLE) FILTER (fee > 0) AS median_fee
FROM latest JOIN listing_pages USING (page_id) LEFT JOIN stated_fees USING (href)
GROUP BY area, building
"""
