"""DuckDB reference implementations of some corpus queries. Input tables must have unique IDs."""

EXACT_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY normalised ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""

MINHASH_DEDUP = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id,
                 unnest([array_to_string(words[n : n + 2], ' ')
                         FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
          FROM split WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY src, dst, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept,
       count(*) AS group_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

SUBSTRING_DEDUP = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS hash
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *,
           bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM (SELECT *, count(hash) OVER (PARTITION BY hash) > 1 AS is_repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_DECONTAMINATION = r"""
WITH split AS MATERIALIZED (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME
          SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
), windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[n : n + 9], ' ')
                   FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[n : n + size - 1], ' ')
                   FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item GROUP BY doc_id
"""
