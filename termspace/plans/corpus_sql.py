"""SQL (DuckDB dialect) stating what the corpus and index steps return.

The input tables are views under their own names (doc_files, stop_terms, ...).
These common table expressions state what the Spark jobs compute in plain
SQL; the tests run them in DuckDB and compare. `corpus_ctes(list_name)`
returns the WITH-list body; each job's query appends its own SELECT.

Decoding: DuckDB prints a blob cast to text with every byte outside
printable ASCII (and the backslash) escaped as \\xNN. Each run of escapes
is turned back into bytes and decoded on its own, with invalid bytes
replaced, then marked as U+FFFD.
"""

from __future__ import annotations

DECODED_TEXT = r"""coalesce(array_to_string(list_transform(
        regexp_extract_all(CAST(content AS VARCHAR), '(\\x[0-9A-F]{2})+|[^\\]+'),
        lambda c: CASE WHEN starts_with(c, '\x')
                  THEN replace(decode(unhex(replace(c, '\x', '')), 'replace'), '?', chr(65533))
                  ELSE c END), ''), '')"""

CLEAN_TERMS = r"""regexp_extract_all(
        regexp_replace(lower(translate(text, 'İ', 'i')), 'https?|ftps?|www', ' ', 'g'), '[a-z]+')"""

QUERY_TERMS = r"""list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]{2,}'), lambda t: lower(t))"""


def corpus_ctes(list_name: str = "default") -> str:
    """manifest, documents, screen, tokens, corpus, stop, bag, postings, n, term_stats."""
    quoted = list_name.replace("'", "''")
    return f"""
firsts AS (
    SELECT path, min(listed_at) AS first_listed_at, count(*) AS n_listings
    FROM doc_files GROUP BY path
),
versions AS (
    SELECT d.path, d.source, f.first_listed_at, f.n_listings, d.content,
           row_number() OVER (PARTITION BY d.path ORDER BY d.content ASC NULLS FIRST) AS rn
    FROM doc_files d JOIN firsts f ON d.path = f.path AND d.listed_at = f.first_listed_at
),
manifest AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS name, source, first_listed_at,
           CAST(octet_length(content) AS BIGINT) AS length, n_listings, content
    FROM versions WHERE rn = 1
),
documents AS (
    SELECT path, {DECODED_TEXT} AS text FROM manifest
),
tokenized AS (
    SELECT path, {CLEAN_TERMS} AS terms FROM documents
),
screen AS (
    SELECT path, CAST(len(terms) AS BIGINT) AS n_tokens, len(terms) > 0 AS accepted FROM tokenized
),
tokens AS (
    SELECT path, CAST(unnest(range(len(terms))) AS INTEGER) AS pos, unnest(terms) AS term
    FROM tokenized
),
corpus AS (
    SELECT path, pos, term FROM tokens WHERE length(term) >= 2
),
stop AS (
    SELECT DISTINCT term FROM stop_terms WHERE list_name = '{quoted}' AND term <> ''
),
bag AS (
    SELECT c.path, c.pos, c.term FROM corpus c
    WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.term = c.term)
),
postings AS (
    SELECT path, term, CAST(count(*) AS BIGINT) AS tf FROM bag GROUP BY path, term
),
n AS (
    SELECT CAST(count(*) AS BIGINT) AS n_docs FROM screen WHERE accepted
),
term_stats AS (
    SELECT p.term, CAST(count(*) AS BIGINT) AS df,
           log10((n.n_docs + log10(n.n_docs)) / count(*)) AS idf
    FROM postings p, n GROUP BY p.term, n.n_docs
),
vocabulary AS (
    SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_id, term FROM term_stats
),
doc_ordinals AS (
    SELECT CAST(row_number() OVER (ORDER BY path) - 1 AS BIGINT) AS doc_index, path
    FROM screen WHERE accepted
)"""
