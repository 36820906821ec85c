"""Reference implementations of selected corpus queries in DuckDB SQL, used as test oracles."""

# Lowercases ASCII A-Z only and converts null to an empty string.
_LOWERCASE_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM usable AS asking JOIN usable AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Reproduces the ``license_findings`` columns derived from the base phrases.
LICENSE_PHRASE_PLACES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place,
           CASE WHEN word = 'cc' AND lead(word) OVER onward = 'by' THEN 'cc-by'
                ELSE CASE [word, lead(word) OVER onward, lead(word, 2) OVER onward]
                    WHEN ['general', 'public', 'license'] THEN 'gpl'
                    WHEN ['all', 'rights', 'reserved'] THEN 'reserved'
                END
           END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

# Reproduces the ``language_model_scores`` columns derived from exact word counts. DuckDB has no
# CRC-32, so the caller must provide a ``folds`` table mapping each ``doc_id`` to ``held_out``.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS all_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, all_tokens AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (all_tokens + 0.1::DOUBLE * (kinds + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, all_tokens
"""
