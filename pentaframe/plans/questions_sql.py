"""DuckDB SQL equivalents of the question encoding jobs."""

from pentaframe.plans.word_vectors_sql import PRETRAINED_VECTORS

_VOCABULARY = r"""
question_words AS (
    SELECT qid, target, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (
        SELECT qid, target,
               regexp_extract_all(lower(coalesce(question_text, '_na_')), '[^\t\n -&(-/:-@\[-`{-~]+') AS words
        FROM questions
    )
), vocabulary AS (
    SELECT word, (row_number() OVER (ORDER BY count(*) DESC, min([qid, place])))::INT AS word_id,
           count(*) AS occurrences
    FROM question_words WHERE target IN (0, 1) GROUP BY word QUALIFY word_id < 50000
)"""

QUESTION_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

QUESTION_PADDED_SEQUENCES = f"""
WITH {_VOCABULARY}, encoded AS (
    SELECT qid, count(word) AS words, count(word_id) AS known,
           coalesce(list(word_id ORDER BY place) FILTER (word_id IS NOT NULL), []) AS ids
    FROM questions LEFT JOIN question_words USING (qid) LEFT JOIN vocabulary USING (word) GROUP BY qid
)
SELECT qid, words::INT AS word_count, known::INT AS known_count,
       array_to_string(list_concat(repeat([0], 100), ids)[-100:], ' ') AS word_ids
FROM encoded
"""

QUESTION_VECTOR_COVERAGE = f"""
WITH {_VOCABULARY}, {PRETRAINED_VECTORS}, counted AS (
    SELECT questions.target, count(word) AS words, count(word_id) AS known,
           count(word_id) FILTER (line_no IS NOT NULL) AS pretrained
    FROM questions LEFT JOIN question_words USING (qid)
    LEFT JOIN vocabulary USING (word) LEFT JOIN pretrained_vectors USING (word)
    GROUP BY qid, questions.target
)
SELECT target, count(*) AS question_count, sum(words)::BIGINT AS word_count,
       sum(known)::BIGINT AS known_count, sum(pretrained)::BIGINT AS pretrained_count,
       count(*) FILTER (known > 100) AS cut_questions, count(*) FILTER (known = 0) AS empty_questions
FROM counted GROUP BY target
"""
