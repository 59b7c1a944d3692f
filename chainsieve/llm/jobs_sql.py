"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id)::INTEGER AS rank,
       c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10"""

EXACT_DUPLICATES = f"""
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
             first(doc_id) OVER (PARTITION BY content ORDER BY length(whole) DESC, doc_id) AS keep_id
      FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '{_WHITESPACE_PATTERN}', '', 'g') AS content
            FROM documents))"""

REPEATED_WORD_SPANS = f"""
WITH split AS (
    SELECT doc_id, list_filter(regexp_split_to_array(coalesce(text, ''), '{_WHITESPACE_PATTERN}'), lambda w: w != '') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) AS seen FROM windows),
judged AS (
    SELECT *, max(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS is_removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
