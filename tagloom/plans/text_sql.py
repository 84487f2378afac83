"""Reference SQL for the expected results of the text processing queries."""

from tagloom.plans.shared_sql import (
    STORED_FLAGS_CTE,
    REQUESTS_CTE,
    STORED_MESSAGES_CTE,
    lowercase_sql,
    term_hash_sql,
    build_terms_cte,
    vectors,
    words,
)

# DuckDB lowercases each character without context, so substitute the word-final sigma first.
_FINAL_SIGMA_EXPR = r"regexp_replace(text, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')"

NORMALIZED_TEXTS = f"""
WITH {REQUESTS_CTE}
SELECT id, regexp_replace({lowercase_sql("message")}, '[^a-z0-9]', ' ', 'g') AS normalized
FROM requests"""

TOKENIZED_TEXTS = f"""
WITH {REQUESTS_CTE}
SELECT id, coalesce(array_to_string(list, ' '), '') AS tokens, CAST(len(list) AS INT) AS word_count
FROM (SELECT id, {words("message")} AS list FROM requests)"""

LEMMATIZED_TEXTS = f"""
WITH {REQUESTS_CTE}, {build_terms_cte("requests")}
SELECT id, coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS lemmas,
       CAST(count(*) FILTER (lemma <> token) AS INT) AS n_changed
FROM requests LEFT JOIN requests_lemmas USING (row_key) GROUP BY id"""

LEMMA_VOCABULARY = f"""
WITH {STORED_MESSAGES_CTE}, {build_terms_cte("kept")}
SELECT token, lemma,
       CASE WHEN lemma <> token AND token IN (SELECT form FROM noun_exceptions) THEN 'exception'
            WHEN lemma <> token THEN 'ending'
            WHEN token IN (SELECT nouns.lemma FROM nouns) THEN 'noun'
            ELSE 'unknown' END AS outcome,
       count(*) AS n_uses, count(DISTINCT row_key) AS n_rows
FROM kept_lemmas GROUP BY token, lemma"""

TERM_COUNTS = f"""
WITH {STORED_MESSAGES_CTE}, {build_terms_cte("kept")}
SELECT term, ngram, count(*) AS n_uses, count(DISTINCT row_key) AS n_rows
FROM kept_terms GROUP BY term, ngram"""

REQUEST_VECTORS = f"""
WITH {REQUESTS_CTE}, {build_terms_cte("requests")}, {vectors("requests_terms")}
SELECT row_key AS id, bucket_no, signed_count, signed_count / norm AS value FROM cells"""

DOCUMENT_VECTORS = rf"""
WITH document_terms AS (
    SELECT doc_id AS row_key,
           unnest(regexp_extract_all({lowercase_sql(_FINAL_SIGMA_EXPR)}, '[\p{{L}}\p{{Nd}}]+')) AS term
    FROM documents),
{vectors("document_terms")}
SELECT row_key AS doc_id, bucket_no, signed_count, signed_count / norm AS value FROM cells"""

HASH_COLLISIONS = f"""
WITH {STORED_MESSAGES_CTE}, {build_terms_cte("kept")},
widths AS (SELECT unnest([65536, 262144, 1048576, 4194304]) AS width),
loads AS (
    SELECT width, count(*) AS load
    FROM (SELECT {term_hash_sql("term")} AS h, unnest((SELECT list(width) FROM widths)) AS width
          FROM (SELECT DISTINCT term FROM kept_terms))
    GROUP BY width, abs(h) % width)
SELECT width, CAST(coalesce(sum(load), 0) AS BIGINT) AS n_terms, count(load) AS used_buckets,
       CAST(coalesce(sum(load) FILTER (load > 1), 0) AS BIGINT) AS colliding_terms,
       coalesce(max(load), 0) AS max_load
FROM widths LEFT JOIN loads USING (width) GROUP BY width"""

DISTINCTIVE_LEMMAS = f"""
WITH {STORED_MESSAGES_CTE}, {STORED_FLAGS_CTE}, {build_terms_cte("kept")},
sizes AS (
    SELECT category, sum(flag) AS with_label, sum(1 - flag) AS without_label
    FROM kept_flags GROUP BY category),
holders AS (
    SELECT category, lemma, count(*) FILTER (flag = 1) AS n_set,
           count(*) FILTER (flag = 0) AS n_unset
    FROM (SELECT DISTINCT row_key, lemma FROM kept_lemmas) JOIN kept_flags USING (row_key)
    GROUP BY category, lemma)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category
            ORDER BY n_set * without_label - n_unset * with_label DESC, lemma) AS INT) AS position,
       lemma, n_set, n_unset, n_set / with_label - n_unset / without_label AS score
FROM holders JOIN sizes USING (category)
WHERE n_set > 0 AND without_label > 0 QUALIFY position <= 10"""
