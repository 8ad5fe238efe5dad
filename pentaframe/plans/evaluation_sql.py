"""DuckDB SQL queries for evaluating model runs."""

from pentaframe.plans.word_vectors_sql import DECIMAL_NUMBER

# DuckDB evaluates range predicates against Parquet statistics, which exclude NaN, so check for NaN explicitly.
_IS_PROBABILITY = "score BETWEEN 0 AND 1 AND NOT isnan(score)"

SCORED = f"""
scored AS (
    SELECT DISTINCT *, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped,
           -ln(if(label = 1, clipped, 1 - clipped)) AS entropy, ((score > 0.5) = (label = 1))::INT AS is_right
    FROM model_outputs WHERE label IN (0, 1) AND {_IS_PROBABILITY}
)"""

_CURVES = f"""{SCORED}, curves AS (
    SELECT DISTINCT run_id, score AS threshold,
           (sum(label) OVER down)::BIGINT AS tp, (sum(1 - label) OVER down)::BIGINT AS fp,
           sum(label) OVER run AS positives, sum(1 - label) OVER run AS negatives
    FROM scored WINDOW run AS (PARTITION BY run_id), down AS (PARTITION BY run_id ORDER BY score DESC)
)"""

BINARY_RUN_REPORT = f"""
WITH {SCORED}
SELECT run_id, count(*) AS examples, sum(label)::BIGINT AS positives,
       avg(is_right) AS accuracy, avg(entropy) AS log_loss,
       coalesce(2 * sum(label * is_right) / nullif(2 * sum(label * is_right) + sum(1 - is_right), 0), 0) AS f1
FROM scored GROUP BY run_id
"""

CUTOFF_COMPARISON = f"""
WITH {SCORED}
SELECT run_id, cutoff,
       count(*) FILTER (score > cutoff AND label = 1) AS tp,
       count(*) FILTER (score > cutoff AND label = 0) AS fp,
       count(*) FILTER (score <= cutoff AND label = 1) AS fn,
       count(*) FILTER (score <= cutoff AND label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT *, unnest([0.5, 0.3]::DOUBLE[]) AS cutoff FROM scored) GROUP BY run_id, cutoff
"""

CUTOFF_FOR_RECALL = f"""
WITH {_CURVES}
SELECT run_id, threshold, tp + fp AS flagged, tp / (tp + fp) AS precision_score, tp / positives AS recall_score
FROM curves WHERE positives > 0 AND 10 * tp >= 9 * positives
QUALIFY threshold = max(threshold) OVER (PARTITION BY run_id)
"""

ROC_CURVE_POINTS = f"""
WITH {_CURVES}
SELECT run_id, threshold, tp AS true_positives, fp AS false_positives,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (SELECT * FROM curves UNION SELECT run_id, NULL, 0, 0, positives, negatives FROM curves)
"""

ROC_AUC_BY_RUN = f"""
WITH {SCORED}, ranked AS (
    SELECT run_id, label,
           rank() OVER (PARTITION BY run_id ORDER BY score)
               + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT run_id, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
       (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY run_id
"""

MULTICLASS_ACCURACY = """
SELECT run_id, count(*) AS examples, count(*) FILTER (predicted = label) AS correct,
       correct / examples AS accuracy, list_max(map_values(histogram(label))) / examples AS majority_share
FROM (SELECT DISTINCT * FROM model_outputs WHERE label >= 0 AND predicted IS NOT NULL) GROUP BY run_id
"""

CLASS_REPORT_BY_RUN = f"""
WITH guesses AS (
    SELECT DISTINCT run_id, example_id, label,
           coalesce(predicted, CASE WHEN {_IS_PROBABILITY} THEN (score > 0.5)::INT END) AS guess
    FROM model_outputs WHERE label >= 0 AND guess IS NOT NULL
), classes AS (
    SELECT run_id, class::VARCHAR AS class_name,
           coalesce(avg((label = guess)::INT) FILTER (guess = class), 0) AS precision_score,
           coalesce(avg((label = guess)::INT) FILTER (label = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support
    FROM (SELECT DISTINCT run_id, unnest([label, guess]) AS class FROM guesses) JOIN guesses USING (run_id)
    GROUP BY run_id, class
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
"""

_HISTORY = rf"""
log_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ';') AS fields
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files WHERE folder = 'history')
), entries AS (
    SELECT file_id, line_no, list_transform(fields, lambda field:
        CASE WHEN regexp_full_match(field, '{DECIMAL_NUMBER}') AND isfinite(TRY_CAST(field AS DOUBLE))
             THEN TRY_CAST(field AS DOUBLE) END) AS numbers
    FROM log_lines WHERE line_no > 1 AND len(fields) = 5 AND regexp_full_match(fields[1], '[0-9]{{1,9}}')
), history AS (
    SELECT file_id, numbers[1]::INT AS epoch, numbers[2] AS acc, numbers[3] AS loss, numbers[4] AS val_acc,
           numbers[5] AS val_loss, (count(*) OVER same_epoch)::INT AS times_logged
    FROM entries WINDOW same_epoch AS (PARTITION BY file_id, numbers[1])
    QUALIFY line_no = max(line_no) OVER same_epoch
)"""

TRAINING_HISTORY_LOAD = f"WITH {_HISTORY} SELECT * FROM history"

EARLY_STOPPING_EPOCHS = f"""
WITH {_HISTORY}, judged AS (
    SELECT *, coalesce(val_loss < coalesce(min(val_loss) OVER earlier, 'infinity'), false) AS improves
    FROM history
    WINDOW earlier AS (PARTITION BY file_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), stretches AS (
    SELECT *, sum((NOT improves)::INT) OVER (PARTITION BY file_id ORDER BY epoch ROWS 9 PRECEDING) = 10 AS stops
    FROM judged
), endings AS (
    SELECT file_id, bool_or(stops) AS stopped_early, coalesce(min(epoch) FILTER (stops), max(epoch)) AS stop_epoch
    FROM stretches GROUP BY file_id
)
SELECT file_id, stopped_early, stop_epoch,
       max(epoch) FILTER (improves) AS best_epoch, arg_max(val_loss, epoch) FILTER (improves) AS best_val_loss
FROM endings JOIN judged USING (file_id) WHERE epoch <= stop_epoch GROUP BY ALL
"""
