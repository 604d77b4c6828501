"""Equivalent DuckDB queries for the corpus plans that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS MATERIALIZED (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT document, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM split)
), common AS (
    SELECT key, true AS dropped FROM keyed WHERE key != ''
    GROUP BY key HAVING count(DISTINCT document) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY document, doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

BENCHMARK_OVERLAPS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id::VARCHAR AS id, text FROM documents
          UNION ALL SELECT true, item_id::VARCHAR, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT number, is_item, id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), windows AS MATERIALIZED (
    SELECT number, is_item, id, place, width, array_to_string(next_words[:width], ' ') AS phrase
    FROM ahead JOIN widths ON width <= len(next_words)
    WHERE NOT is_item OR width = least(n_words, 10)
), hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT own.number, item.id AS item,
                 unnest(range(own.place, own.place + own.width)) AS hit
          FROM windows AS own JOIN windows AS item USING (phrase)
          WHERE item.is_item AND NOT own.is_item)
    GROUP BY number
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (number) WHERE NOT is_item
"""

CONVERSATION_DIGESTS = """
WITH joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS turns,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
          FROM conversations)
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(learned) AS loss_chars,
       sha256(learned) AS loss_sha256
FROM joined
"""
