"""Reference SQL for the expected results of the data preparation queries."""

from tagloom.plans.shared_sql import (
    CLEAN_ROWS_CTE,
    PARSED_LABELS_CTE,
    nullify_missing_sql,
    build_parsed_labels_cte,
)
from tagloom.schema import LABELS

_WIDE_LABEL_COLUMNS = ", ".join(
    f"actual[{index}] AS {label}" for index, label in enumerate(LABELS, 1)
)
_LABEL_INDEX_EXPR = "CAST(generate_subscripts(items, 1) - 1 AS INT) AS label_no"
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'

_EXPECTED_NAMES_CTE = f"""{PARSED_LABELS_CTE},
used AS (SELECT * FROM strings WHERE valid AND id IN (SELECT id FROM messages)),
first_names AS (
    SELECT {_LABEL_INDEX_EXPR}, unnest(names) AS expected
    FROM (SELECT * FROM used ORDER BY id, categories LIMIT 1))"""

CLEAN_ROWS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT id, message, original, genre, {_WIDE_LABEL_COLUMNS} FROM clean"""

MERGED_ROWS = f"""
{CLEAN_ROWS}
UNION ALL
SELECT * FROM stored_messages WHERE id NOT IN (SELECT id FROM clean)"""

PARSED_RECORDS = f"""
WITH fields AS (
    SELECT record_id, raw_text,
           list_transform(regexp_extract_all(',' || raw_text, ',({_FIELD_PATTERN})', 1),
               lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS unquoted,
           list_transform(unquoted, lambda f: {nullify_missing_sql("f")}) AS v
    FROM message_csv WHERE raw_text NOT IN ('', 'id,message,original,genre')),
judged AS (
    SELECT record_id,
           CASE WHEN NOT regexp_full_match(raw_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN 'bad_quoting'
                WHEN len(v) > 4 THEN 'too_many_fields'
                WHEN v[1] IS NULL THEN 'ok'
                WHEN regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
                    THEN 'ok'
                ELSE 'bad_id' END AS status,
           CASE WHEN status = 'ok' THEN v END AS good
    FROM fields)
SELECT record_id, status, CAST(good[1] AS BIGINT) AS id, good[2] AS message, good[3] AS original,
       good[4] AS genre
FROM judged"""

JOINED_ROWS = """
SELECT id, message, original, genre, categories FROM messages JOIN message_categories USING (id)"""

NAME_AGREEMENT = f"""
WITH {_EXPECTED_NAMES_CTE}
SELECT label_no, expected AS category, count(*) FILTER (found = expected) AS n_agreeing,
       count(*) FILTER (found <> expected) AS n_differing
FROM (SELECT {_LABEL_INDEX_EXPR}, unnest(names) AS found FROM used) JOIN first_names USING (label_no)
GROUP BY label_no, expected"""

QUARANTINED_STRINGS = f"""
WITH {PARSED_LABELS_CTE}
SELECT *, count(*) AS copies FROM (
    SELECT id, categories,
           CASE WHEN coalesce(categories, '') = '' THEN 'missing'
                WHEN len(items) <> {len(LABELS)} THEN 'item_count' ELSE 'bad_value' END AS reason,
           CAST(CASE WHEN reason <> 'missing' THEN len(items) END AS INT) AS n_items,
           CASE WHEN reason = 'bad_value' THEN list_position(sound, false) - 1 END AS first_bad
    FROM strings WHERE NOT valid)
GROUP BY ALL"""

DIGIT_COUNTS = f"""
WITH {PARSED_LABELS_CTE}
SELECT label_no, CAST(d AS INT) AS digit, CAST(d <> '0' AS INT) AS flag, count(*) AS count
FROM (SELECT {_LABEL_INDEX_EXPR}, unnest(digits) AS d FROM strings WHERE valid) GROUP BY ALL"""

NAME_MISMATCHES = f"""
WITH {_EXPECTED_NAMES_CTE}
SELECT label_no, found, expected, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       found IN (SELECT expected FROM first_names) AS moved
FROM (SELECT id, {_LABEL_INDEX_EXPR}, unnest(names) AS found FROM strings WHERE valid)
JOIN first_names USING (label_no)
WHERE found <> expected GROUP BY label_no, found, expected"""

UNMATCHED_IDS = """
SELECT 'messages' AS side, id, count(*) AS n_rows
FROM messages ANTI JOIN message_categories USING (id) GROUP BY id
UNION ALL
SELECT 'message_categories', id, count(*)
FROM message_categories ANTI JOIN messages USING (id) GROUP BY id"""

DUPLICATE_ROWS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT id, message, original, genre, array_to_string(actual, '') AS flags, count(*) AS copies,
       count(DISTINCT categories) AS n_spellings
FROM pairs WHERE valid GROUP BY id, message, original, genre, actual HAVING count(*) > 1"""

_VOTE_COUNTS_CTE = f"""{PARSED_LABELS_CTE},
votes AS (
    SELECT id, label_no, count(*) FILTER (flag = 1) AS n_set, count(*) FILTER (flag = 0) AS n_unset
    FROM (SELECT id, {_LABEL_INDEX_EXPR}, unnest(actual) AS flag FROM strings WHERE valid AND id IS NOT NULL)
    GROUP BY id, label_no)"""

LABEL_CONFLICTS = (
    f"WITH {_VOTE_COUNTS_CTE} SELECT * FROM votes WHERE n_set > 0 AND n_unset > 0"
)

_ANNOTATOR_VOTES_CTE = f"""{build_parsed_labels_cte("annotations")},
ballots AS (
    SELECT id, annotator_id, {_LABEL_INDEX_EXPR}, unnest(actual) AS flag
    FROM (SELECT * FROM strings WHERE valid AND id IS NOT NULL AND annotator_id IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY id, annotator_id ORDER BY labelled_at DESC, categories) = 1))"""

LABEL_AGREEMENT = f"""
WITH {_ANNOTATOR_VOTES_CTE},
pairs AS (
    SELECT id, label_no, count(DISTINCT a.annotator_id) AS n_votes, avg(a.flag) AS share,
           avg(CAST(a.flag <> b.flag AS INT)) AS differing
    FROM ballots a JOIN ballots b USING (id, label_no)
    WHERE a.annotator_id <> b.annotator_id GROUP BY ALL),
sums AS (
    SELECT label_no, count(*) AS n_ids, count(*) FILTER (differing > 0) AS n_disputed,
           sum(n_votes) AS n, sum(round(n_votes * share)) AS n_set,
           sum(n_votes * differing) AS observed, avg(share) AS share, avg(differing) AS differing
    FROM pairs GROUP BY label_no)
SELECT label_no, n_ids, n_disputed,
       1 - (n - 1) * observed / nullif(2 * n_set * (n - n_set), 0) AS alpha,
       1 - differing / nullif(2 * share * (1 - share), 0) AS kappa
FROM sums"""

ANNOTATOR_SCORES = f"""
WITH {_ANNOTATOR_VOTES_CTE},
verdicts AS (
    SELECT a.id, a.annotator_id, a.flag, CASE WHEN count(b.flag) >= 2 THEN avg(b.flag) END AS share
    FROM ballots a LEFT JOIN ballots b
        ON a.id = b.id AND a.label_no = b.label_no AND a.annotator_id <> b.annotator_id
    GROUP BY a.id, a.annotator_id, a.label_no, a.flag),
judged AS (
    SELECT annotator_id, count(share) > 0 AS compared,
           count(*) FILTER (flag = 0 AND share > 0.5) AS missed,
           count(*) FILTER (flag = 1 AND share < 0.5) AS extra
    FROM verdicts GROUP BY id, annotator_id)
SELECT annotator_id, count(*) AS n_votes, count(*) FILTER (compared) AS n_compared,
       CAST(sum(missed) AS BIGINT) AS n_missed, CAST(sum(extra) AS BIGINT) AS n_extra,
       count(*) FILTER (compared AND missed + extra = 0) AS n_exact,
       n_exact / nullif(n_compared, 0) AS accuracy
FROM judged GROUP BY annotator_id"""

RECONCILIATION = f"""
WITH {CLEAN_ROWS_CTE}
SELECT (SELECT count(*) FROM messages) AS message_rows,
       (SELECT count(*) FROM message_categories) AS category_rows,
       (SELECT count(*) FROM messages ANTI JOIN strings USING (id)) AS unmatched_messages,
       (SELECT count(*) FROM strings ANTI JOIN messages USING (id)) AS unmatched_categories,
       count(*) AS joined_rows,
       count(*) FILTER (NOT valid) AS rejected_rows,
       count(*) FILTER (valid AND list_max(digits) > '1') AS clamped_rows,
       count(*) FILTER (valid) - (SELECT count(*) FROM clean) AS duplicate_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(DISTINCT id) FROM clean) AS clean_ids
FROM pairs"""
