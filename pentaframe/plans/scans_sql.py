"""DuckDB SQL equivalents of the scan validation and batching jobs."""

SCAN_CLASS_BALANCE = """
SELECT label,
       CASE WHEN label IS NOT NULL THEN row_number() OVER (ORDER BY label NULLS LAST) - 1 END::INT AS class_index,
       count(*) AS scans, round_even(100 * count(*) / sum(count(*)) OVER (), 0)::INT AS share_percent
FROM scan_labels GROUP BY label
"""

SCAN_MANIFEST_AUDIT = """
SELECT coalesce(file_name, scan_id || '.tif') AS file_name,
       CASE WHEN scan_files.file_name IS NULL THEN 'missing'
            WHEN scan_id IS NULL THEN 'unlisted'
            WHEN height > 0 AND width > 0 AND channels IN (1, 3)
                 AND octet_length(pixels) = height::HUGEINT * width * channels THEN 'ok'
            ELSE 'damaged' END AS verdict,
       label, octet_length(pixels) AS byte_count, sha256(pixels) AS digest
FROM scan_labels FULL JOIN scan_files ON scan_files.file_name = scan_id || '.tif'
"""

SCAN_ORDERED_BATCHES = """
WITH numbered AS (
    SELECT scan_id, label, row_number() OVER (ORDER BY scan_id) - 1 AS row_index
    FROM scan_labels WHERE label IS NOT NULL AND scan_id || '.tif' IN (SELECT file_name FROM scan_files)
)
SELECT *, row_index // 128 AS batch_no, (count(*) OVER (PARTITION BY row_index // 128))::INT AS batch_size
FROM numbered
"""
