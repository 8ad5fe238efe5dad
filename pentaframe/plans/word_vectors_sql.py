"""DuckDB SQL equivalents of the pretrained word vector jobs."""

DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PRETRAINED_VECTORS = f"""
vector_lines AS (
    SELECT line_no, fields[1] AS word,
           list_transform(fields[2:], lambda x:
               CASE WHEN regexp_full_match(x, '{DECIMAL_NUMBER}') THEN TRY_CAST(x AS FLOAT) END) AS vector
    FROM (SELECT line_no, string_split(line, ' ') AS fields FROM word_vector_lines)
), pretrained_vectors AS (
    SELECT word, line_no, vector::DOUBLE[] AS vector FROM vector_lines
    WHERE word <> '' AND len(vector) = 300 AND len(list_filter(vector, lambda x: isfinite(x))) = 300
    QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
)"""

WORD_VECTORS_LOAD = f"""
WITH {PRETRAINED_VECTORS}
SELECT word, line_no, vector[1]::FLOAT AS first_value, vector[300]::FLOAT AS last_value,
       sqrt(list_dot_product(vector, vector)) AS vector_norm
FROM pretrained_vectors
"""

WORD_VECTOR_STATS = f"""
WITH {PRETRAINED_VECTORS}
SELECT count(DISTINCT word) AS words, max(dims)::INT AS dims,
       avg(element) AS element_mean, stddev_pop(element) AS element_sd
FROM (SELECT word, len(vector) AS dims, unnest(vector) AS element FROM pretrained_vectors)
"""
