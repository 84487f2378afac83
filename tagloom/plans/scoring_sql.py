"""Reference SQL for the expected results of the scoring queries."""

from tagloom.plans.shared_sql import (
    PREDICTIONS_CTE,
    STORED_FLAGS_CTE,
    LABEL_LIST_CTE,
    REQUESTS_CTE,
    STORED_MESSAGES_CTE,
    PARSED_LABELS_CTE,
    build_margins_cte,
    build_terms_cte,
    vectors,
)

SCORED_REQUESTS_CTE = f"{REQUESTS_CTE}, {build_margins_cte('requests')}"

REQUEST_PREDICTIONS = f"""
WITH {SCORED_REQUESTS_CTE}, {PREDICTIONS_CTE}
SELECT id, message, flags, positive FROM requests JOIN answers USING (row_key)"""

MODEL_SUMMARY = f"""
WITH {SCORED_REQUESTS_CTE},
sizes AS (
    SELECT category, count(*) AS n, sum(abs(weight)) AS total
    FROM coefficients WHERE weight <> 0 GROUP BY category),
usage AS (SELECT category, count(*) AS times FROM margins WHERE prediction = 1 GROUP BY category)
SELECT category, label_no, intercept, coalesce(n, 0) AS n_weights, coalesce(total, 0) AS weight_sum,
       coalesce(times, 0) AS n_predicted
FROM intercepts LEFT JOIN sizes USING (category) LEFT JOIN usage USING (category)"""

REQUEST_MARGINS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT row_key AS id, category, margin, prediction FROM margins"""

NAMED_PREDICTIONS = rf"""
WITH {SCORED_REQUESTS_CTE}
SELECT row_key AS id, category, label_no,
       array_to_string(list_transform(
           regexp_extract_all(replace(category, '_', ' '), '\p{{L}}+|\P{{L}}+'),
           lambda run: upper(run[1]) || lower(run[2:])), '') AS display_name
FROM margins WHERE prediction = 1"""

UNLABELLED_PREDICTIONS = f"""
WITH {PARSED_LABELS_CTE},
unlabelled AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, * FROM (
        SELECT DISTINCT id, message
        FROM messages ANTI JOIN (SELECT id FROM strings WHERE valid) USING (id)
        WHERE id IS NOT NULL)),
{build_margins_cte("unlabelled")}, {PREDICTIONS_CTE}
SELECT id, message, flags, positive FROM unlabelled JOIN answers USING (row_key)"""

REVIEW_QUEUE = f"""
WITH {SCORED_REQUESTS_CTE},
open_texts AS (
    SELECT min(id) AS id, count(*) AS n_requests
    FROM requests GROUP BY message
    HAVING NOT bool_or(id IN (
        SELECT id FROM reviews
        WHERE len(actual) = 36 AND len(list_filter(actual, lambda flag: flag IN (0, 1))) = 36)))
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY round(abs(margin), 6), id) AS INT)
           AS position,
       id, n_requests, margin
FROM open_texts JOIN margins ON id = row_key QUALIFY position <= 10"""

TOP_CONTRIBUTING_TERMS = f"""
WITH {SCORED_REQUESTS_CTE},
weighed AS MATERIALIZED (
    SELECT row_key, category, term, signed_uses * weight AS push
    FROM (SELECT row_key, term, bucket_no, sum(sign) AS signed_uses FROM hashed GROUP BY ALL)
    JOIN coefficients USING (bucket_no)),
pushes AS (
    SELECT row_key AS id, category, term, push / norm AS contribution
    FROM (SELECT * FROM weighed
          SEMI JOIN (SELECT * FROM margins WHERE prediction = 1) USING (row_key, category))
    JOIN (SELECT DISTINCT row_key, norm FROM cells) USING (row_key))
SELECT id, category,
       CAST(row_number() OVER (PARTITION BY id, category ORDER BY contribution DESC, term) AS INT)
           AS position,
       term, contribution
FROM pushes WHERE contribution > 0 QUALIFY position <= 3"""

TOP_WEIGHTED_BUCKETS = f"""
WITH {STORED_MESSAGES_CTE}, {build_terms_cte("kept")}, {vectors("kept_terms")},
heaviest AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY abs(weight) DESC, bucket_no)
                   AS INT) AS position
    FROM coefficients WHERE weight <> 0 QUALIFY position <= 10),
occupants AS (
    SELECT bucket_no, first(term ORDER BY uses DESC, term) AS term,
           first(sign ORDER BY uses DESC, term) AS sign, count(*) AS n
    FROM (SELECT bucket_no, term, sign, count(*) AS uses FROM hashed GROUP BY ALL)
    GROUP BY bucket_no)
SELECT category, position, bucket_no, weight, term, coalesce(n, 0) AS n_terms,
       weight * sign AS effect
FROM heaviest LEFT JOIN occupants USING (bucket_no)"""

LABEL_DRIFT = f"""
WITH {SCORED_REQUESTS_CTE}, {LABEL_LIST_CTE}, {STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE},
stored_shares AS (
    SELECT category, avg(flag) AS stored_share
    FROM label_list LEFT JOIN kept_flags USING (category) GROUP BY category)
SELECT CAST(received_at AS DATE) AS day, category, count(*) AS n_requests,
       count(*) FILTER (prediction = 1) AS n_predicted, avg(prediction) AS share, stored_share,
       avg(prediction) / nullif(stored_share, 0) AS ratio
FROM requests JOIN margins USING (row_key) JOIN stored_shares USING (category)
GROUP BY day, category, stored_share"""

UNSEEN_LEMMAS = f"""
WITH {REQUESTS_CTE}, {build_terms_cte("requests")}, {STORED_MESSAGES_CTE}, {build_terms_cte("kept")}
SELECT CAST(received_at AS DATE) AS day, count(DISTINCT id) AS n_requests, count(lemma) AS n_words,
       count(lemma) FILTER (known IS NULL) AS n_unseen,
       count(DISTINCT lemma) FILTER (known IS NULL) AS n_unseen_lemmas,
       n_unseen / nullif(n_words, 0) AS unseen_share
FROM requests LEFT JOIN requests_lemmas USING (row_key)
LEFT JOIN (SELECT DISTINCT lemma, true AS known FROM kept_lemmas) USING (lemma)
GROUP BY day"""
