"""DuckDB SQL reference implementations of two corpus queries, over the same tables."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAPS = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word_no FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# Computes every language model output column except the n-gram score. The empty token marks the end of a text.
UNIGRAM_SCORES = rf"""
WITH RECURSIVE checksums (doc_id, bits_done, state) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bits_done + 1,
           xor(state >> 1, 3988292384 * (xor(state, ascii(concat(doc_id)[bits_done // 8 + 1]) >> bits_done % 8) & 1))
    FROM checksums WHERE bits_done < 8 * len(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(arg_max(state, bits_done), 4294967295) % 5 = 1 AS held_out FROM checksums GROUP BY doc_id
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
