"""DuckDB SQL queries that compute transitions, Q-learning targets and Q-value tables from logged episodes."""

from pentaframe.plans.episodes_sql import OBSERVATIONS

_BOARDS = f"""{OBSERVATIONS}, boards AS (
    SELECT *, list_concat([player], monsters, diamonds, walls) AS points,
        monsters IS NOT NULL AND diamonds IS NOT NULL AND walls IS NOT NULL
            AND len(list_filter(points, lambda p: len(p) = 2 AND list_count(p) = 2)) = len(points) AS is_readable,
        is_readable AND len(monsters) = 2 AND len(diamonds) = 3 AND len(walls) = 10 AS is_standard,
        list_transform(monsters, lambda m:
            sqrt((m[1]::DOUBLE - player[1]) ** 2 + (m[2]::DOUBLE - player[2]) ** 2)) AS distances,
        len(q_online) = 9 AND len(list_filter(q_online, lambda q: isfinite(q))) = 9 AS has_online,
        len(q_target) = 9 AND len(list_filter(q_target, lambda q: isfinite(q))) = 9 AS has_target
    FROM observations
)"""

TRANSITIONS = f"""{_BOARDS}, transitions AS (
    SELECT a.episode_id, a.step, a.action_taken, b.reward, b.end_game AS done, a, b,
           CASE WHEN b.end_game THEN b.reward::DOUBLE
                WHEN b.has_online AND b.has_target
                THEN b.reward + 0.95 * b.q_target[list_position(b.q_online, list_max(b.q_online))]::DOUBLE
           END AS target
    FROM boards a JOIN boards b ON a.episode_id = b.episode_id AND a.step::BIGINT + 1 = b.step
    WHERE NOT a.end_game
)"""

_HAS_TARGETS = "action_taken BETWEEN 1 AND 9 AND a.has_online AND target IS NOT NULL"

OBSERVATION_FEATURES = f"""
WITH {_BOARDS}
SELECT episode_id, step,
       (generate_subscripts(features, 1) - 1)::INT AS feature_no, unnest(features) AS feature_value
FROM (SELECT *, list_concat(flatten(points)::DOUBLE[], distances) AS features FROM boards WHERE is_readable)
"""

STATE_VISIT_COUNTS = f"""
WITH {_BOARDS}
SELECT array_to_string(
           flatten(list_concat([player], list_sort(monsters), list_sort(diamonds), list_sort(walls))), ','
       ) AS state,
       count(*) AS visits, count(DISTINCT episode_id) AS episodes, count(*) FILTER (end_game) AS endings
FROM boards WHERE is_standard GROUP BY state
"""

GREEDY_ACTIONS = f"""
WITH {_BOARDS}
SELECT episode_id, step, allowed AS greedy_action, q_online[allowed]::DOUBLE AS greedy_value,
       action_taken = allowed AS followed
FROM (SELECT *, unnest(possible_actions) AS allowed FROM boards WHERE has_online)
WHERE allowed BETWEEN 1 AND 9
QUALIFY row_number() OVER (PARTITION BY episode_id, step ORDER BY greedy_value DESC, allowed) = 1
"""

DAILY_EXPLORATION_RATE = f"""
WITH {OBSERVATIONS}, moves AS (
    SELECT logged_at, followed, len(list_intersect(possible_actions, range(1, 10))) AS options
    FROM ({GREEDY_ACTIONS}) JOIN observations USING (episode_id, step)
    WHERE action_taken BETWEEN 1 AND 9 AND list_contains(possible_actions, action_taken)
)
SELECT logged_at::DATE AS logged_day, count(*) AS moves, count(*) FILTER (NOT followed) AS explored,
       explored / nullif(greatest(sum(1 - 1 / options), explored), 0) AS epsilon
FROM moves GROUP BY logged_day
"""

KEEP_AWAY_ACTIONS = f"""
WITH {OBSERVATIONS}, directions(allowed, dx, dy) AS (
    VALUES (1, 1, -1), (2, 1, 0), (3, 1, 1), (4, 0, -1), (5, 0, 0), (6, 0, 1), (7, -1, -1), (8, -1, 0), (9, -1, 1)
), options AS (
    SELECT *, unnest(possible_actions) AS allowed FROM observations
    WHERE len(monsters) > 0 AND len(monsters) + 1
        = len(list_filter(list_concat([player], monsters), lambda p: len(p) = 2 AND list_count(p) = 2))
)
SELECT episode_id, step, allowed AS keep_away_action,
       list_min(list_transform(monsters, lambda m:
           sqrt((m[1]::DOUBLE - player[1] - dx) ** 2 + (m[2]::DOUBLE - player[2] - dy) ** 2))) AS clearance,
       action_taken = allowed AS followed
FROM options JOIN directions USING (allowed)
QUALIFY row_number() OVER (PARTITION BY episode_id, step ORDER BY clearance DESC, allowed) = 1
"""

REPLAY_TRAINING_TABLE = f"""
WITH {TRANSITIONS}
SELECT episode_id, step, action_taken, reward, done,
       array_to_string(flatten(a.points), ',') AS state, array_to_string(flatten(b.points), ',') AS next_state,
       a.distances[1] AS distance_1, a.distances[2] AS distance_2, target
FROM transitions WHERE action_taken BETWEEN 1 AND 9 AND a.is_standard AND b.is_standard
"""

Q_TARGET_VECTORS = f"""
WITH {TRANSITIONS}
SELECT episode_id, step, slot::INT AS slot, a.q_online[slot]::DOUBLE AS predicted,
       if(slot = action_taken, target, predicted) AS target
FROM (SELECT *, unnest(range(1, 10)) AS slot FROM transitions WHERE {_HAS_TARGETS})
"""

Q_TRAINING_LOG = f"""
WITH {TRANSITIONS}
SELECT a.setup_id AS setup_id, count(*) AS transitions,
       sum((target - a.q_online[action_taken]::DOUBLE) ** 2) / (9 * count(*)) AS loss,
       avg(list_max(a.q_online)::DOUBLE) AS mean_q
FROM transitions WHERE {_HAS_TARGETS} GROUP BY ALL
"""

REPLAY_MEMORY_LATEST = f"""
WITH {TRANSITIONS}
SELECT episode_id, step, action_taken, reward, done,
       row_number() OVER (ORDER BY b.logged_at DESC, episode_id DESC, step DESC) - 1 AS recency
FROM transitions QUALIFY recency < 1000000
"""

_SWEEPS = ",".join(f"""
sweep_{sweep} AS MATERIALIZED (
    SELECT moves.state, action_taken, count(*) AS transitions,
           avg(reward + 0.95 * if(done, 0, coalesce(best, 0))) AS q_value
    FROM moves LEFT JOIN (SELECT state, max(q_value) AS best FROM sweep_{sweep - 1} GROUP BY state) reached
        ON reached.state = next_state
    GROUP BY ALL
)""" for sweep in range(1, 21))

Q_VALUE_ITERATION = f"""
WITH {OBSERVATIONS}, positions AS (
    SELECT *, array_to_string(flatten(list_concat([player], list_sort(monsters))), ',') AS state
    FROM observations
    WHERE len(monsters) = 2
      AND len(list_filter(list_concat([player], monsters), lambda p: len(p) = 2 AND list_count(p) = 2)) = 3
), moves AS MATERIALIZED (
    SELECT a.state, a.action_taken, b.state AS next_state, b.reward, b.end_game AS done
    FROM positions a JOIN positions b ON a.episode_id = b.episode_id AND a.step::BIGINT + 1 = b.step
    WHERE NOT a.end_game AND a.action_taken BETWEEN 1 AND 9
), sweep_0 AS (SELECT state, 0::DOUBLE AS q_value FROM moves), {_SWEEPS}
SELECT * FROM sweep_20
"""
