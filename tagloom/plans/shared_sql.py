"""Common table expressions (CTEs) shared by the reference SQL queries.

They deliberately use the simplest approach, such as joining before deduplicating and stripping
suffixes from words, so that they validate the Spark plans independently.
"""

from tagloom.functions.missing import MISSING_MARKERS
from tagloom.functions.text import FUSED_WORDS
from tagloom.operators.lemmas import SUFFIX_RULES
from tagloom.schema import LABELS

LABEL_COLUMNS = ", ".join(LABELS)


def nullify_missing_sql(expr: str) -> str:
    """Build a SQL expression that replaces missing-value markers with null."""
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS} THEN {expr} END"


def lowercase_sql(expr: str) -> str:
    """Build a SQL expression for full Unicode lowercasing, where U+0130 becomes two characters."""
    return f"lower(replace(coalesce({expr}, ''), chr(304), 'i' || chr(775)))"


def words(expr: str) -> str:
    """Build a SQL expression that tokenizes text into a list of words."""
    return f"""flatten(list_transform(regexp_extract_all({lowercase_sql(expr)}, '[a-z0-9]+'),
        lambda w: CASE WHEN w IN {FUSED_WORDS} THEN [w[:3], w[4:]] ELSE [w] END))"""


def term_hash_sql(expr: str) -> str:
    """Build a SQL expression for a term's signed 32-bit hash."""
    return f"(CAST('0x' || md5({expr})[:8] AS BIGINT) - 2147483648)"


def build_terms_cte(table: str) -> str:
    """Build ``<table>_lemmas`` and ``<table>_terms`` from a table of ``row_key`` and ``message``."""
    return f"""
{table}_tokens AS (
    SELECT row_key, unnest(list) AS token, generate_subscripts(list, 1) AS place
    FROM (SELECT row_key, {words("message")} AS list FROM {table})),
{table}_forms AS (SELECT DISTINCT token FROM {table}_tokens),
{table}_candidates AS (
    SELECT token, token AS lemma, 0 AS step, 0 AS rank FROM {table}_forms
    UNION ALL
    SELECT token, lemma, 1, entry_no FROM {table}_forms JOIN noun_exceptions ON token = form
    UNION ALL
    SELECT token, left(token, length(token) - length(plural)) || singular, 1, rank
    FROM {table}_forms
    JOIN (VALUES {", ".join(str((rank, *rule)) for rank, rule in enumerate(SUFFIX_RULES))})
        endings(rank, plural, singular) ON ends_with(token, plural)
    WHERE token NOT IN (SELECT form FROM noun_exceptions)),
{table}_choices AS (
    SELECT token, first(lemma ORDER BY length(lemma), step, rank, lemma) AS lemma
    FROM {table}_candidates WHERE lemma <> '' AND lemma IN (SELECT lemma FROM nouns)
    GROUP BY token),
{table}_lemmas AS (
    SELECT row_key, place, token, coalesce(lemma, token) AS lemma
    FROM {table}_tokens LEFT JOIN {table}_choices USING (token)),
{table}_terms AS (
    SELECT row_key, lemma AS term, 1 AS ngram FROM {table}_lemmas
    UNION ALL
    SELECT a.row_key, a.lemma || ' ' || b.lemma, 2
    FROM {table}_lemmas a
    JOIN {table}_lemmas b ON a.row_key = b.row_key AND a.place + 1 = b.place)"""


def vectors(term_table: str) -> str:
    """Build CTEs for hashed term occurrences (``hashed``) and sparse vector entries (``cells``)."""
    return f"""
hashed AS (
    SELECT row_key, term, CAST(abs(h) % 1048576 AS INT) AS bucket_no, if(h < 0, -1, 1) AS sign
    FROM (SELECT *, {term_hash_sql("term")} AS h FROM {term_table})),
cells AS (
    SELECT *, sqrt(sum(pow(signed_count, 2)) OVER (PARTITION BY row_key)) AS norm
    FROM (SELECT row_key, bucket_no, CAST(sum(sign) AS INT) AS signed_count
          FROM hashed GROUP BY ALL HAVING sum(sign) <> 0))"""


def build_margins_cte(table: str) -> str:
    """Build the stored model's ``margins`` CTE for a table of ``row_key`` and ``message``."""
    return f"""{build_terms_cte(table)}, {vectors(f"{table}_terms")},
products AS (
    SELECT row_key, category, sum(signed_count / norm * weight) AS product
    FROM cells JOIN coefficients USING (bucket_no) GROUP BY ALL),
margins AS (
    SELECT row_key, category, label_no, intercept + coalesce(product, 0) AS margin,
           CAST(margin > 0 AS INT) AS prediction
    FROM (SELECT row_key, unnest((SELECT list(category) FROM intercepts)) AS category FROM {table})
    JOIN intercepts USING (category) LEFT JOIN products USING (row_key, category))"""


def build_parsed_labels_cte(table: str, n_labels: int | str = len(LABELS)) -> str:
    """Build the ``strings`` CTE, which parses and validates the table's packed label strings."""
    return f"""
strings AS (
    SELECT *, string_split(categories, ';') AS items,
           list_transform(items, lambda item: right(item, 1)) AS digits,
           list_transform(digits, lambda d: regexp_full_match(d, '[0-9]')) AS sound,
           coalesce(len(items) = {n_labels} AND list_bool_and(sound), false) AS valid,
           list_transform(digits, lambda d: CAST(d <> '0' AS INT)) AS actual,
           list_transform(items, lambda item: left(item, -2)) AS names
    FROM {table})"""


LABEL_LIST_CTE = f"""
label_list AS (
    SELECT unnest({list(LABELS)}) AS category,
           CAST(unnest(range({len(LABELS)})) AS INT) AS label_no)"""

LENGTH_BINS_CTE = """
bins(bin_no, word_count_bin, low, high) AS (
    VALUES (1, '0-9', 1, 10), (2, '10-19', 11, 20), (3, '20-29', 21, 30), (4, '30-39', 31, 40),
           (5, '40-49', 41, 50), (6, '50+', 51, 2147483647))"""

REQUESTS_CTE = """
requests AS (SELECT DISTINCT id AS row_key, * FROM incoming)"""

STORED_MESSAGES_CTE = f"""
kept AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, id, message, genre, [{LABEL_COLUMNS}] AS actual
    FROM stored_messages)"""

STORED_FLAGS_CTE = f"""
kept_flags AS (
    SELECT row_key, id, genre, unnest({list(LABELS)}) AS category, unnest(actual) AS flag
    FROM kept)"""

STORED_BINS_CTE = f"""{LENGTH_BINS_CTE},
kept_bins AS (
    SELECT row_key, n_words, word_count_bin
    FROM (SELECT row_key, len({words("message")}) AS n_words FROM kept)
    LEFT JOIN bins ON n_words BETWEEN low AND high)"""

PREDICTIONS_CTE = """
answers AS (
    SELECT row_key, string_agg(prediction, '' ORDER BY label_no) AS flags,
           coalesce(string_agg(category, ';' ORDER BY label_no) FILTER (prediction = 1), '')
               AS positive
    FROM margins GROUP BY row_key)"""

PARSED_LABELS_CTE = build_parsed_labels_cte("message_categories")

CLEAN_ROWS_CTE = f"""{PARSED_LABELS_CTE},
pairs AS (
    SELECT id, {nullify_missing_sql("message")} AS message, {nullify_missing_sql("original")} AS original,
           {nullify_missing_sql("genre")} AS genre, categories, digits, valid, actual
    FROM messages JOIN strings USING (id)),
clean AS (SELECT DISTINCT id, message, original, genre, actual FROM pairs WHERE valid)"""
