"""Brute-force DuckDB SQL reference implementations of the queries in ``queries``."""

from tagloom.llm.license_texts import PHRASES, TEMPLATES
from tagloom.llm.licenses import LONG_TEMPLATE_WORDS, WORD, LabelledTexts

_LOWERED_CTE = """
lowered AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)"""


def _values(texts: LabelledTexts) -> str:
    return ", ".join(f"($${label}$$, $${text.lower()}$$)" for label, text in texts)


EXACT_DUPLICATES = f"""
WITH {_LOWERED_CTE}
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE {_LOWERED_CTE},
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i : i + 4], ' ')
    )) AS shingle
    FROM split
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

LICENSE_LABELS = f"""
WITH {_LOWERED_CTE},
split AS (SELECT doc_id, regexp_extract_all(text, '{WORD}') AS words FROM lowered),
phrases AS (
    SELECT label, string_split(text, ' ') AS phrase FROM (VALUES {_values(PHRASES)}) t(label, text)
),
templates AS (
    SELECT label, len(words) AS n_words,
        list_filter(words, lambda word, i: list_position(words, word) = i) AS template
    FROM (
        SELECT label, regexp_extract_all(text, '{WORD}') AS words
        FROM (VALUES {_values(TEMPLATES)}) t(label, text)
    )
),
blocks AS (
    SELECT doc_id, regexp_extract_all(unnest(string_split(text, chr(10))), '{WORD}') AS block
    FROM lowered
),
windows AS (
    SELECT doc_id, unnest(list_transform(
        range(0, len(words), stride), lambda i: words[i + 1 : i + 2 * stride]
    )) AS block
    FROM split, (SELECT max(n_words) AS stride FROM templates)
),
shares AS (
    SELECT doc_id, label, len(list_intersect(block, template)) AS n, len(template) AS size
    FROM blocks, templates
    UNION ALL SELECT doc_id, label, len(list_intersect(block, template)), len(template)
    FROM windows, templates
    WHERE len(template) >= {LONG_TEMPLATE_WORDS} OR (' ' || array_to_string(block, '  ') || ' ')
        LIKE ('% ' || array_to_string(template, ' % ') || ' %')
),
found AS (
    SELECT doc_id, label, 1::DOUBLE AS score, unnest(list_filter(
        range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase
    )) AS place
    FROM split, phrases
    UNION ALL SELECT doc_id, label, n / size, NULL FROM shares WHERE 10 * n >= 9 * size
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place >= 0), '') AS base_labels,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
    coalesce(max(score), 0) AS score
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND v.vec_id != q.vec_id
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""
