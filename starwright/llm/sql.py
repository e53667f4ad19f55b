"""Independent DuckDB SQL reference implementations of selected queries, used by the tests to verify results."""

from __future__ import annotations

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

WORDS_OUTSIDE_REPEATED_PASSAGES = f"""
WITH split AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM windows),
covered AS (SELECT *, bool_or(recurs) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS gone FROM judged),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT gone GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)"""

UNIGRAM_SCORES = f"""
WITH lowered AS (
    SELECT row_number() OVER () AS row_no, doc_id, held_out,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS MATERIALIZED (SELECT row_no, doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       fsum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_no, doc_id, held_out, train_tokens"""
