"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DEDUP = """
WITH normalized AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, row_number() OVER () AS number,
        [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.number, q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

IMPORTANCE_SAMPLE = r"""
WITH RECURSIVE texts AS (
    SELECT *, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT true AS own, doc_id, text FROM documents
          UNION ALL SELECT false, NULL, text FROM benchmark)
),
features AS (SELECT own, number, unnest(words) AS word FROM texts),
-- DuckDB has no CRC-32, so it is worked out here: first for every byte, then byte by byte.
remainders(byte, step, remainder) AS (
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT byte, step + 1, xor(remainder >> 1, (remainder & 1) * 3988292384)
    FROM remainders WHERE step < 8
),
checksums(word, rest, crc) AS (
    SELECT DISTINCT word, hex(encode(word)), 4294967295 FROM features
    UNION ALL
    SELECT word, rest[3:], xor(crc >> 8, remainder)
    FROM checksums JOIN remainders
        ON step = 8 AND byte = xor(crc & 255, try_cast('0x' || rest[:2] AS BIGINT))
    WHERE rest <> ''
),
hashed AS (
    SELECT own, number, xor(crc, 4294967295) % 10000 AS bucket
    FROM features JOIN checksums USING (word) WHERE rest = ''
),
counts AS (
    SELECT bucket, count_if(own)::DOUBLE AS s, count_if(NOT own)::DOUBLE AS t
    FROM hashed GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
scored AS (
    SELECT doc_id, count(gain) AS n_features,
        coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM texts LEFT JOIN hashed USING (own, number) LEFT JOIN gains USING (bucket)
    WHERE own GROUP BY number, doc_id
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id NULLS LAST) AS place,
        count_if(n_features >= 20) OVER () * 10 // 100 AS places
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= places, place, NULL) AS rank FROM placed
"""

MINED_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, row_number() OVER () AS number,
        if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
        [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND vec_id IS NOT NULL
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT a.number AS anchor, a.vec_id AS anchor_id, c.number, c.vec_id,
        a.label = c.label AS alike,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(a.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors a, vectors c
    WHERE a.vec_id % 50 = 0
),
positives AS (
    SELECT * FROM scored WHERE alike AND vec_id <> anchor_id
    QUALIFY row_number() OVER (PARTITION BY anchor ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor, p.number ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor)
WHERE NOT n.alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""
