"""Reference SQL for the expected streaming output after all input has been processed."""

from tagloom.plans.quality_sql import CONFUSION_COUNTS
from tagloom.plans.scoring_sql import SCORED_REQUESTS_CTE
from tagloom.plans.shared_sql import (
    PREDICTIONS_CTE,
    STORED_BINS_CTE,
    STORED_FLAGS_CTE,
    STORED_MESSAGES_CTE,
)
from tagloom.schema import LABELS

TIMESTAMPED_PREDICTIONS = f"""
WITH {SCORED_REQUESTS_CTE}, {PREDICTIONS_CTE}
SELECT id, received_at, flags, positive FROM requests JOIN answers USING (row_key)"""

HOURLY_LABELS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS hour_start, category,
       count(*) FILTER (prediction = 1) AS n_predicted, count(*) AS n_requests
FROM requests JOIN margins USING (row_key) GROUP BY hour_start, category HAVING n_predicted > 0"""

CURRENT_SENDERS = f"""
WITH {SCORED_REQUESTS_CTE}, {PREDICTIONS_CTE}
SELECT sender_id, count(*) OVER (PARTITION BY sender_id) AS n_requests, id AS last_id,
       coalesce(sent_at, received_at) AS last_at, positive
FROM requests JOIN answers USING (row_key) WHERE sender_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY last_at DESC, id DESC) = 1"""

LABEL_LENGTH_GRID = f"""
WITH {STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE}, {STORED_BINS_CTE},
members AS (
    SELECT row_key, category, coalesce(word_count_bin, 'none') AS word_count_bin
    FROM (SELECT row_key, category FROM kept_flags WHERE flag = 1
          UNION ALL SELECT row_key, '(all)' FROM kept)
    JOIN kept_bins USING (row_key))
SELECT category, word_count_bin, count(row_key) AS count
FROM (SELECT word_count_bin, unnest({[*LABELS, "(all)"]}) AS category
      FROM (SELECT word_count_bin FROM bins UNION ALL SELECT 'none'))
LEFT JOIN members USING (category, word_count_bin) GROUP BY category, word_count_bin"""

REVIEW_SCORES = f"""
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM ({CONFUSION_COUNTS})"""
