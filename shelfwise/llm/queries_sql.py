"""DuckDB SQL reference versions of some ``queries``, without Bloom filters, prefixes or hashing."""

_WORDS = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, size,
               unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM items WHERE size > 0
    ), places AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM docs, (SELECT DISTINCT size FROM windows)
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_words, list_sort(list(DISTINCT item_id)) AS ids
        FROM (
            SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
            FROM places JOIN windows USING (phrase)
        ) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_words, 0) AS n_hit,
           coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

LANGUAGE_MODEL_SCORES = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    tokens AS (SELECT doc_id, unnest(words) AS w, unnest(range(len(words))) AS place FROM docs),
    grams AS (
        SELECT *, lag(w, 2) OVER text AS u, lag(w) OVER text AS v
        FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ), elsewhere AS (
        SELECT doc_id, place,
               count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
               count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
               count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
               count(u) OVER (PARTITION BY u, v, w)
                   - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
        FROM grams
    ), scored AS (
        SELECT doc_id, sign(c1) + sign(c2) + sign(c3) AS n,
               0.4 ** (least(place + 1, 3) - n) * CASE n
                   WHEN 3 THEN c3 / lag(c2) OVER text
                   WHEN 2 THEN c2 / lag(c1) OVER text
                   ELSE greatest(c1, 1) / greatest(c0, 1) END AS score
        FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
           10 ** -avg(log10(score)) AS perplexity,
           count(*) FILTER (n = 0) AS n_unknown, count(*) FILTER (n = 1) AS n_by_unigram,
           count(*) FILTER (n = 2) AS n_by_bigram, count(*) FILTER (n = 3) AS n_by_trigram
    FROM docs LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
