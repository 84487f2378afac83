"""Reference SQL for the overview queries."""

from tagloom.plans.shared_sql import (
    CLEAN_ROWS_CTE,
    STORED_BINS_CTE,
    STORED_FLAGS_CTE,
    LABEL_LIST_CTE,
    STORED_MESSAGES_CTE,
)

_TOTALS_CTE = f"""{LABEL_LIST_CTE}, {STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE},
totals AS (
    SELECT category, label_no, count(*) FILTER (flag = 1) AS count, count(flag) AS n_rows
    FROM label_list LEFT JOIN kept_flags USING (category) GROUP BY category, label_no)"""

_LENGTH_DISTRIBUTION = f"""{LABEL_LIST_CTE}, {STORED_FLAGS_CTE}, {STORED_BINS_CTE},
mix AS (
    SELECT category, bin_no, word_count_bin, count(row_key) AS count
    FROM (SELECT *, unnest((SELECT list(category) FROM label_list)) AS category FROM bins)
    LEFT JOIN (SELECT * FROM kept_flags JOIN kept_bins USING (row_key) WHERE flag = 1)
        USING (category, word_count_bin)
    GROUP BY ALL)
SELECT category, word_count_bin, count,
       CAST(sum(count) OVER (PARTITION BY category) AS BIGINT) AS total_count,
       CAST(printf('%.2f', count / nullif(total_count, 0) * 100) AS DOUBLE) AS percentage,
       CAST(row_number() OVER (ORDER BY category, bin_no DESC) AS INT) AS position
FROM mix"""

LABEL_TOTALS = f"""
WITH {_TOTALS_CTE}
SELECT category, count, count / nullif(n_rows, 0) AS share FROM totals"""

VARYING_LABELS = f"""
WITH {_TOTALS_CTE}
SELECT category, label_no, CAST(row_number() OVER (ORDER BY label_no) - 1 AS INT) AS train_no
FROM totals WHERE count NOT IN (0, n_rows)"""

TOP_LABELS = f"""
WITH {_TOTALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, category) AS INT) AS position, category, count
FROM totals QUALIFY position <= 10"""

LENGTH_HISTOGRAM = f"""
WITH {STORED_MESSAGES_CTE}, {STORED_BINS_CTE}
SELECT word_count_bin, bin_no AS position, count(row_key) AS count,
       count(row_key) / nullif(sum(count(row_key)) OVER (), 0) AS share
FROM bins LEFT JOIN kept_bins USING (word_count_bin) GROUP BY word_count_bin, bin_no"""

STORED_LENGTH_DISTRIBUTION = f"WITH {STORED_MESSAGES_CTE}, {_LENGTH_DISTRIBUTION}"

RAW_LENGTH_DISTRIBUTION = f"""
WITH {CLEAN_ROWS_CTE}, kept AS MATERIALIZED (SELECT row_number() OVER () AS row_key, * FROM clean),
{_LENGTH_DISTRIBUTION}"""

COMBINED_SUMMARIES = f"""
SELECT summary, position, category, word_count_bin, count, total_count, percentage FROM (
    SELECT 'top_labels' AS summary, * FROM ({TOP_LABELS})
    UNION ALL BY NAME SELECT 'length_histogram' AS summary, * FROM ({LENGTH_HISTOGRAM})
    UNION ALL BY NAME SELECT 'label_length_share' AS summary, * FROM ({STORED_LENGTH_DISTRIBUTION}))"""

MESSAGES_BY_LABEL = f"""
WITH {STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE}
SELECT DISTINCT category, kept.id, message, kept.genre
FROM kept_flags JOIN kept USING (row_key) WHERE flag = 1"""

GENRE_TOP_LABELS = f"""
WITH {STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE}
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY count DESC, category) AS INT)
           AS position,
       category, count, share
FROM (SELECT genre, category, CAST(sum(flag) AS BIGINT) AS count, avg(flag) AS share
      FROM kept_flags GROUP BY genre, category)
WHERE count > 0 QUALIFY position <= 10"""

LABEL_COOCCURRENCE = f"""
WITH {_TOTALS_CTE},
together AS (
    SELECT a.category AS first, b.category AS second, count(*) AS n
    FROM kept_flags a JOIN kept_flags b USING (row_key)
    WHERE a.flag = 1 AND b.flag = 1 GROUP BY ALL)
SELECT a.category AS category_a, b.category AS category_b, a.count AS count_a, b.count AS count_b,
       coalesce(n, 0) AS count_both,
       count_both / nullif(count_a + count_b - count_both, 0) AS overlap
FROM totals a JOIN totals b ON a.label_no < b.label_no
LEFT JOIN together ON a.category = together.first AND b.category = together.second"""

LABEL_SET_COUNTS = f"""
WITH {LABEL_LIST_CTE}, {STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE},
label_sets AS (
    SELECT string_agg(flag, '' ORDER BY label_no) AS flags,
           coalesce(string_agg(category, ';' ORDER BY label_no) FILTER (flag = 1), '') AS positive,
           CAST(sum(flag) AS INT) AS n_labels
    FROM kept_flags JOIN label_list USING (category) GROUP BY row_key)
SELECT *, count(*) AS count, count(*) / (SELECT count(*) FROM kept) AS share
FROM label_sets GROUP BY flags, positive, n_labels"""
