"""DuckDB SQL queries for loading, auditing and scoring game episode logs."""

OBSERVATIONS = (
    "observations AS (SELECT DISTINCT ON (episode_id, step) * FROM game_steps)"
)

_SETUPS = r"""
setup_documents AS (
    SELECT file_id AS setup_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM landed_files WHERE folder = 'game_setup'
), setups AS (
    SELECT setup_id, doc,
           list_transform(
               json_extract(doc, ['$.params.nmonsters', '$.params.ndiamonds', '$.params.nwalls'])::VARCHAR[],
               lambda size: CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN TRY_CAST(size AS INT) END
           ) AS sizes
    FROM setup_documents
)"""

GAME_START_STATES_LOAD = f"""
WITH {_SETUPS}, states AS (
    SELECT setup_id, doc, sizes, (generate_subscripts(listed, 1) - 1)::INT AS state_no, unnest(listed) AS state
    FROM (SELECT *, json_extract(doc, '$.states[*]') AS listed FROM setups)
)
SELECT setup_id, state_no,
       (state ->> '$.player[0]')::INT AS player_x, (state ->> '$.player[1]')::INT AS player_y,
       json_array_length(state ->> 'monsters')::INT AS monster_count,
       json_array_length(state ->> 'diamonds')::INT AS diamond_count,
       json_array_length(state ->> 'walls')::INT AS wall_count,
       coalesce((doc ->> '$.params.monster_vision_range')::INT, 1) AS monster_vision_range,
       coalesce((doc ->> '$.params.max_moves')::INT, 100) AS max_moves,
       coalesce((doc ->> '$.params.diamond_reward')::INT, 10) AS diamond_reward,
       coalesce((doc ->> '$.params.survival_reward')::INT, 1) AS survival_reward,
       coalesce(monster_count = sizes[1] AND diamond_count = sizes[2] AND wall_count = sizes[3], false)
           AS sizes_ok
FROM states
"""

EPISODE_LOG_AUDIT = f"""
WITH {_SETUPS}
SELECT setup_id, episode_id, count(DISTINCT step) AS observations, count(*) - count(DISTINCT step) AS repeats,
       greatest(max(step)::BIGINT + 1, 0) - count(DISTINCT step) FILTER (step >= 0) AS missing_steps,
       CASE WHEN max(list_count(sizes)) = 3 THEN
           count(DISTINCT step) FILTER ([len(monsters), len(diamonds), len(walls)] IS DISTINCT FROM sizes)
       END AS wrong_sizes
FROM game_steps LEFT JOIN setups USING (setup_id) GROUP BY setup_id, episode_id
"""

EPISODE_SCORES = f"""
WITH {OBSERVATIONS}
SELECT episode_id, sum(reward)::BIGINT AS score, max(step) AS moves, bool_or(end_game) AS finished
FROM observations GROUP BY episode_id
"""

_RUNNING = f"""{OBSERVATIONS}, running AS (
    SELECT *, (sum(reward) OVER (PARTITION BY episode_id ORDER BY step))::BIGINT AS total_score FROM observations
)"""

EPISODE_RUNNING_SCORE = (
    f"WITH {_RUNNING} SELECT episode_id, step, reward, total_score FROM running"
)

EPISODE_SCORE_REPORT = f"""
WITH {OBSERVATIONS}, episodes AS (
    SELECT setup_id, sum(reward)::DOUBLE AS score, bool_or(end_game) AS ended
    FROM observations GROUP BY setup_id, episode_id
)
SELECT setup_id, count(*) FILTER (ended) AS finished, count(*) FILTER (NOT ended) AS unfinished,
       avg(score) FILTER (ended) AS mean_score, median(score) FILTER (ended) AS median_score
FROM episodes GROUP BY setup_id
"""

EPISODE_JSON_EXPORT = f"""
WITH {_RUNNING}
SELECT episode_id, count(*) AS observations,
       to_json(list(
           struct_pack(step, reward, total_score, end_game, player, monsters, diamonds, walls, possible_actions)
           ORDER BY step
       ))::VARCHAR AS log_json
FROM running GROUP BY episode_id
"""
