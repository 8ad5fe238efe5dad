"""DuckDB reference queries for each streaming job's output after all input files are processed."""

from pentaframe.plans.episodes_sql import OBSERVATIONS
from pentaframe.plans.evaluation_sql import SCORED
from pentaframe.plans.listings_sql import FIELDS, RECORDS
from pentaframe.plans.replay_sql import TRANSITIONS
from pentaframe.plans.restaurants_sql import RESTAURANTS

REVIEW_STREAM_CITY_STARS = f"""
WITH {RESTAURANTS}
SELECT city, reviews.stars::INT AS stars, count(DISTINCT review_id) AS review_count
FROM reviews JOIN restaurants USING (business_id) WHERE reviews.stars IN (1, 2, 3, 4, 5) GROUP BY ALL
"""

LISTING_STREAM_TABLE = (
    f"WITH {RECORDS} SELECT DISTINCT {FIELDS} FROM records WHERE is_valid"
)

EPISODE_STREAM_SCORES = f"""
WITH {OBSERVATIONS},
ends AS (SELECT episode_id, min(step) AS moves FROM observations WHERE end_game AND step >= 0 GROUP BY ALL)
SELECT episode_id, moves, sum(reward)::BIGINT AS score
FROM observations JOIN ends USING (episode_id) WHERE step BETWEEN 0 AND moves
GROUP BY ALL HAVING count(*) - 1 = moves
"""

TRANSITION_STREAM = f"""
WITH {TRANSITIONS}
SELECT episode_id, step, action_taken, reward, done,
       a.player[1] AS player_x, a.player[2] AS player_y, b.player[1] AS next_x, b.player[2] AS next_y
FROM transitions
"""

SCORE_STREAM_DAILY_METRICS = f"""
WITH {SCORED}
SELECT run_id, scored_at::DATE AS scored_day, count(*) AS examples, avg(is_right) AS accuracy,
       avg(entropy) AS log_loss, count(*) FILTER (score > 0.3) AS flagged
FROM scored GROUP BY ALL
"""
