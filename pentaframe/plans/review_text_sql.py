"""DuckDB SQL equivalents of the review text preprocessing jobs."""

from pentaframe.plans.restaurants_sql import RESTAURANTS
from pentaframe.plans.word_vectors_sql import PRETRAINED_VECTORS

# MLlib's default English stop words.
STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
    hers herself it its itself they them their theirs themselves what which who whom this that these
    those am is are was were be been being have has had having do does did doing a an the and but if or
    because as until while of at by for with about against between into through during before after
    above below to from up down in out on off over under again further then once here there when where
    why how all any both each few more most other some such no nor not only own same so than too very s
    t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
    they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
    weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
    couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's
    would
""".split()

_TOKENIZED = rf"""
tokenized AS (
    SELECT review_id, business_id,
           CASE WHEN trimmed <> '' THEN regexp_split_to_array(trimmed, '[\s\v]') ELSE [] END AS tokens,
           list_filter(tokens, lambda t: t NOT IN ({", ".join(f"$${word}$$" for word in STOP_WORDS)})) AS kept
    FROM (
        SELECT DISTINCT review_id, business_id, regexp_replace(lower(text), '[\s\v]+$', '') AS trimmed
        FROM reviews
    )
)"""

REVIEW_TOKENS = f"""
WITH {_TOKENIZED}
SELECT review_id, len(tokens)::INT AS token_count, len(kept)::INT AS kept_count,
       coalesce(array_to_string(kept, ' '), '') AS kept_tokens
FROM tokenized
"""

REVIEW_WORD_COUNTS = f"""
WITH {_TOKENIZED}, {RESTAURANTS}
SELECT word, count(*) AS occurrences, count(DISTINCT review_id) AS review_count
FROM (SELECT review_id, unnest(kept) AS word FROM tokenized SEMI JOIN restaurants USING (business_id))
GROUP BY word HAVING occurrences >= 10
"""

REVIEW_DOCUMENT_VECTORS = f"""
WITH {_TOKENIZED}, {PRETRAINED_VECTORS}, elements AS (
    SELECT review_id, generate_subscripts(vector, 1) AS dim, unnest(vector) / kept_count AS share
    FROM (SELECT review_id, len(kept) AS kept_count, unnest(kept) AS word FROM tokenized)
    JOIN pretrained_vectors USING (word)
), means AS (
    SELECT review_id, count(*) AS known, sum(share) AS mean FROM elements GROUP BY review_id, dim
), described AS (
    SELECT review_id, max(known) AS known, sqrt(sum(mean * mean)) AS norm, max(mean) AS largest
    FROM means GROUP BY review_id
)
SELECT review_id, len(kept)::INT AS kept_count, coalesce(known, 0)::INT AS known_count,
       coalesce(norm, 0) AS vector_norm, coalesce(largest, 0) AS largest_value
FROM tokenized LEFT JOIN described USING (review_id)
"""
