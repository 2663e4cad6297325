"""DuckDB reference queries for the corpus jobs, without hashing or candidate generation.

They compare all pairs and assume unique ids, so they are only suitable for small, clean tables.
"""

# Connected components: map each `id` in the symmetric edge list `links (one, other)` to the
# smallest reachable id.
_COMPONENTS = """
    reached (id, other) AS (
        SELECT one, one FROM links
        UNION
        SELECT id, links.other FROM reached JOIN links ON reached.other = links.one
    ),
    components AS (SELECT id, min(other) AS first_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[start : start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links (one, other) AS (
        SELECT a.doc_id, b.doc_id FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ),
    {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(first_id, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

LINE_DEDUP = r"""
WITH
    lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ),
    trimmed AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
        FROM lines
    ),
    cuts AS (
        SELECT doc_id, number, true AS cut FROM trimmed WHERE content <> ''
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
    ),
    cleaned AS (
        SELECT doc_id, count(cut) AS removed,
            coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (cut IS NULL), '') AS rest
        FROM lines LEFT JOIN cuts USING (doc_id, number) GROUP BY doc_id
    )
SELECT doc_id, rest AS text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

VECTOR_DUPLICATES = f"""
WITH RECURSIVE
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
            AND list_bool_or([part <> 0 FOR part IN embedding])
    ),
    links (one, other) AS (
        SELECT a.vec_id, b.vec_id FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
    ),
    degrees AS (SELECT one AS vec_id, count(*) AS degree FROM links GROUP BY one),
    {_COMPONENTS}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(first_id, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN components ON id = vec_id
"""
