"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

# Covers all columns of ``ngram_scores`` except the model's ``score``. The empty string is the end-of-text token.
# DuckDB has no CRC-32 function, so a recursive CTE computes each id's checksum bit by bit.
UNIGRAM_SCORES = rf"""
WITH RECURSIVE ids AS (SELECT DISTINCT doc_id, doc_id::VARCHAR AS digits FROM documents),
crc_steps AS (
    SELECT doc_id, digits, 0 AS bit, 4294967295::BIGINT AS state FROM ids
    UNION ALL
    SELECT doc_id, digits, bit + 1,
           xor(state >> 1, (xor(state, ascii(digits[1 + bit // 8]) >> bit % 8) & 1) * 3988292384)
    FROM crc_steps WHERE bit < 8 * length(digits)
),
unseen AS (
    SELECT doc_id FROM crc_steps WHERE bit = 8 * length(digits) AND xor(state, 4294967295) % 10 = 0
),
tokens AS (
    SELECT row_id, doc_id, coalesce(doc_id IN (FROM unseen), false) AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), '')) AS word
    FROM (SELECT row_number() OVER () AS row_id, doc_id, text FROM documents)
),
counts AS (SELECT word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10(coalesce(seen, 0) + 0.1))
           - count(*) * (SELECT log10(coalesce(sum(seen), 0) + 0.1 * (count(*) + 1)) FROM counts)
           AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY row_id, doc_id, held_out
"""
