"""Reference SQL for the expected results of the quality queries.

Most build on the ``outcomes`` CTE, which has one row per scored record and label. It holds the
actual value (``truth``), the prediction (``guess``), whether all of the record's labels match
(``exact``), and the grouping key for metrics (``part``).
"""

from tagloom.plans.scoring_sql import SCORED_REQUESTS_CTE
from tagloom.plans.shared_sql import (
    STORED_BINS_CTE,
    STORED_FLAGS_CTE,
    LABEL_LIST_CTE,
    REQUESTS_CTE,
    STORED_MESSAGES_CTE,
    build_margins_cte,
)
from tagloom.schema import LABELS


def _is_complete_sql(flags_column: str) -> str:
    valid_flags = f"list_filter({flags_column}, lambda flag: flag IN (0, 1))"
    return f"len({flags_column}) = {len(LABELS)} AND len({valid_flags}) = {len(LABELS)}"


def _support_weighted_mean_sql(metric: str) -> str:
    return f"sum({metric} * support) / nullif(sum(support) FILTER ({metric} IS NOT NULL), 0)"


_REVIEW_OUTCOMES_CTE = f"""
usable AS (SELECT * FROM reviews WHERE {_is_complete_sql("actual")} AND {_is_complete_sql("predicted")}),
verdicts AS (
    SELECT id, actual = predicted AS exact, unnest({list(LABELS)}) AS category,
           unnest(actual) AS truth, unnest(predicted) AS guess
    FROM usable)"""

_MODEL_OUTCOMES_CTE = f"""{STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE}, {build_margins_cte("kept")},
judged AS (
    SELECT row_key, id, genre, category, flag AS truth, prediction AS guess, margin,
           bool_and(flag = prediction) OVER (PARTITION BY row_key) AS exact
    FROM (SELECT * REPLACE (coalesce(prediction, 0) AS prediction)
          FROM kept_flags LEFT JOIN margins USING (row_key, category)))"""

_GROUP_METRICS_CTE = """
per_label AS (
    SELECT part, count(*) AS n, count(*) FILTER (exact) AS n_exact, sum(truth * guess) AS hits,
           sum(truth) AS cases, sum(guess) AS claims
    FROM outcomes GROUP BY part, category),
weighted AS (SELECT *, cases / nullif(sum(cases) OVER (PARTITION BY part), 0) AS w FROM per_label),
part_scores AS (
    SELECT part, max(n) AS n_rows, max(n_exact) / max(n) AS accuracy,
           coalesce(sum(w * hits / nullif(claims, 0)), 0) AS "precision",
           coalesce(sum(w * hits / nullif(cases, 0)), 0) AS recall,
           coalesce(sum(w * 2 * hits / nullif(cases + claims, 0)), 0) AS f1
    FROM weighted GROUP BY part)"""

_CLASSIFICATION_REPORT = f"""
classes AS (
    SELECT category, CAST(side AS VARCHAR) AS class,
           count(*) FILTER (truth = side AND guess = side) AS hits,
           count(*) FILTER (guess = side) AS claims, count(*) FILTER (truth = side) AS support,
           hits / nullif(claims, 0) AS "precision", hits / nullif(support, 0) AS recall,
           2 * hits / (claims + support) AS f1
    FROM (SELECT *, unnest([0, 1]) AS side FROM outcomes)
    GROUP BY category, side HAVING claims + support > 0)
SELECT category, class, "precision", recall, f1, support FROM classes
UNION ALL
SELECT category, 'macro', avg("precision"), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY category
UNION ALL
SELECT category, 'weighted', {_support_weighted_mean_sql('"precision"')}, {_support_weighted_mean_sql("recall")},
       {_support_weighted_mean_sql("f1")}, CAST(sum(support) AS BIGINT)
FROM classes GROUP BY category
UNION ALL
SELECT category, 'accuracy', NULL, NULL, sum(hits) / sum(support), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY category"""

_SHARED_LABELS_CTE = f"""{LABEL_LIST_CTE},
shared AS (SELECT category FROM label_list SEMI JOIN intercepts USING (category))"""

CONFUSION_COUNTS = f"""
WITH {LABEL_LIST_CTE}, {_REVIEW_OUTCOMES_CTE}
SELECT category,
       count(*) FILTER (truth = 1 AND guess = 1) AS tp,
       count(*) FILTER (truth = 0 AND guess = 1) AS fp,
       count(*) FILTER (truth = 1 AND guess = 0) AS fn,
       count(*) FILTER (truth = 0 AND guess = 0) AS tn
FROM label_list LEFT JOIN verdicts USING (category) GROUP BY category"""

SUBSET_ACCURACY = f"""
WITH {_REVIEW_OUTCOMES_CTE}
SELECT count(*) AS n_rows, (SELECT count(*) FROM reviews) - count(*) AS n_skipped,
       count(*) FILTER (actual = predicted) AS n_exact, n_exact / nullif(n_rows, 0) AS accuracy
FROM usable"""

WEIGHTED_SCORES = f"""
WITH {_REVIEW_OUTCOMES_CTE}, outcomes AS (SELECT *, 'all' AS part FROM verdicts), {_GROUP_METRICS_CTE}
SELECT coalesce(max("precision"), 0) AS "precision", coalesce(max(recall), 0) AS recall,
       coalesce(max(f1), 0) AS f1, (SELECT count(*) FROM outcomes WHERE truth = 1) AS support
FROM part_scores"""

REVIEW_REPORT = f"WITH {_REVIEW_OUTCOMES_CTE}, outcomes AS (SELECT * FROM verdicts), {_CLASSIFICATION_REPORT}"

LABEL_CONFUSIONS = f"""
WITH {_REVIEW_OUTCOMES_CTE},
misses AS (
    SELECT unnest(list_filter(names, lambda name, i: actual[i] > predicted[i])) AS missed,
           list_filter(names, lambda name, i: actual[i] < predicted[i]) AS surplus
    FROM (SELECT *, {list(LABELS)} AS names FROM usable))
SELECT missed, shown, count(*) AS count, count(*) / n_missed AS share
FROM (SELECT missed, n_missed, unnest(surplus) AS shown
      FROM (SELECT *, count(*) OVER (PARTITION BY missed) AS n_missed FROM misses))
GROUP BY missed, shown, n_missed"""

DAILY_SCORES = f"""
WITH {_REVIEW_OUTCOMES_CTE}, {REQUESTS_CTE},
outcomes AS (
    SELECT *, CAST(received_at AS DATE) AS part FROM verdicts LEFT JOIN requests USING (id)),
{_GROUP_METRICS_CTE}
SELECT part AS day, * EXCLUDE (part) FROM part_scores"""

MODEL_COMPARISON = f"""
WITH {LABEL_LIST_CTE}, {_REVIEW_OUTCOMES_CTE}, {SCORED_REQUESTS_CTE},
replayed AS (
    SELECT category, guess = truth AS old_right, coalesce(prediction, 0) = truth AS new_right
    FROM verdicts JOIN requests USING (id) LEFT JOIN margins USING (row_key, category))
SELECT category, count(*) FILTER (old_right AND new_right) AS both_right,
       count(*) FILTER (old_right AND NOT new_right) AS only_old_right,
       count(*) FILTER (NOT old_right AND new_right) AS only_new_right,
       count(*) FILTER (NOT old_right AND NOT new_right) AS both_wrong
FROM label_list LEFT JOIN replayed USING (category) GROUP BY category"""

MODEL_REPORT = f"""
WITH {_MODEL_OUTCOMES_CTE},
outcomes AS (
    SELECT * FROM judged WHERE margin IS NOT NULL
    QUALIFY count(DISTINCT truth) OVER (PARTITION BY category) = 2),
{_CLASSIFICATION_REPORT}"""

SLICE_SCORES = f"""
WITH {_MODEL_OUTCOMES_CTE}, {STORED_BINS_CTE},
outcomes AS (
    SELECT *, unnest([['genre', genre], ['length', word_count_bin]]) AS part
    FROM judged JOIN kept_bins USING (row_key)),
{_GROUP_METRICS_CTE}
SELECT part[1] AS dimension, part[2] AS slice, * EXCLUDE (part) FROM part_scores"""

LABEL_AUC = f"""
WITH {_MODEL_OUTCOMES_CTE}, {_SHARED_LABELS_CTE},
ranked AS (
    SELECT category, truth, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM judged WINDOW rising AS (PARTITION BY category ORDER BY round(margin, 6)))
SELECT category, count(*) FILTER (truth = 1) AS n_set, count(*) FILTER (truth = 0) AS n_unset,
       (sum(mean_rank * truth) - n_set * (n_set + 1) / 2) / nullif(n_set * n_unset, 0) AS auc
FROM shared LEFT JOIN ranked USING (category) GROUP BY category"""

THRESHOLD_SWEEP = f"""
WITH {_MODEL_OUTCOMES_CTE}, {_SHARED_LABELS_CTE},
swept AS (
    SELECT category, threshold, count(*) FILTER (margin > threshold AND truth = 1) AS tp,
           count(*) FILTER (margin > threshold AND truth = 0) AS fp,
           count(*) FILTER (margin <= threshold AND truth = 1) AS fn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT category, unnest(range(-8, 9)) / 8 AS threshold FROM shared)
    LEFT JOIN judged USING (category) GROUP BY category, threshold)
SELECT *,
       row_number() OVER (PARTITION BY category ORDER BY f1 DESC, abs(threshold), threshold) = 1
           AS best
FROM swept"""

WORST_ERRORS = f"""
WITH {_MODEL_OUTCOMES_CTE}
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY abs(margin) DESC, id, actual) AS INT)
           AS position,
       id, actual, margin
FROM (SELECT DISTINCT category, id, truth AS actual, round(margin, 6) AS margin
      FROM judged WHERE truth <> guess AND margin IS NOT NULL)
QUALIFY position <= 10"""
