"""Building blocks of the DuckDB statements that restate some jobs in plain SQL.

The statements are independent second opinions used by the test suite: they compute the
same results over the same tables, registered as views under their table names, without any
of the Spark machinery. The token expression mirrors Java's full lower-casing, which DuckDB
lacks for two cases: a capital sigma at the end of a word becomes a final sigma, and a dotted
capital I becomes i followed by a combining dot above.
"""

from __future__ import annotations


def tok(expr: str) -> str:
    """DuckDB list of word tokens of ``expr``, as the Spark token expression gives them."""
    fixed = (
        f"regexp_replace(replace(coalesce({expr}, ''), 'İ', 'i' || chr(775)), "
        r"'(\p{L})Σ([^\p{L}\p{N}]|$)', '\1ς\2', 'g')"
    )
    return rf"regexp_extract_all(lower({fixed}), '[\p{{L}}\p{{N}}]+')"


def has_word(expr: str) -> str:
    return rf"coalesce(regexp_matches({expr}, '[\p{{L}}\p{{N}}]'), false)"


# Published versions with validity intervals, shared by the search statements.
VERSIONS_CTE = """
commits AS (
  SELECT index_id, commit_id, min(committed_at) AS committed_at FROM commit_log GROUP BY ALL
),
versions AS (
  SELECT f.index_id, f.commit_id, f.doc_id, any_value(f.title) AS title,
         any_value(f.body) AS body, any_value(c.committed_at) AS committed_at
  FROM doc_feed f JOIN commits c USING (index_id, commit_id)
  GROUP BY f.index_id, f.commit_id, f.doc_id
),
valid AS (
  SELECT *, lead(committed_at) OVER (
      PARTITION BY index_id, doc_id ORDER BY committed_at, commit_id) AS valid_to
  FROM versions
),
fields AS (
  SELECT index_id, field_name, any_value(position) AS position, any_value(indexed) AS indexed,
         any_value(stored) AS stored
  FROM index_fields GROUP BY ALL
)"""

VISIBLE = (
    "(CASE WHEN r.as_of IS NULL THEN v.valid_to IS NULL "
    "ELSE v.committed_at <= r.as_of AND (v.valid_to IS NULL OR v.valid_to > r.as_of) END)"
)


def search_ctes() -> str:
    """CTEs up to per-request BM25 contributions: ``parts`` (request_id, index_id, doc_id,
    commit_id, field, term, tf, dl, df, n_docs, avgdl, contribution) and ``reqs``."""
    return f"""
WITH {VERSIONS_CTE},
reqs AS (
  SELECT request_id, any_value(index_id) AS index_id, any_value(query_text) AS query_text,
         any_value(top_k) AS top_k, any_value(as_of) AS as_of
  FROM search_requests GROUP BY request_id
),
qterms AS (
  SELECT DISTINCT request_id, unnest({tok('query_text')}) AS term FROM reqs
),
snap AS (
  SELECT r.request_id, v.index_id, v.commit_id, v.doc_id, v.title, v.body
  FROM reqs r JOIN valid v ON v.index_id = r.index_id AND {VISIBLE}
),
snapstats AS (
  SELECT request_id, count(*) AS n_docs,
         sum(len({tok('title')})) AS title_tokens, sum(len({tok('body')})) AS body_tokens
  FROM snap GROUP BY request_id
),
vtok AS (
  SELECT v.index_id, v.commit_id, v.doc_id, f.field_name AS field,
         {tok("CASE f.field_name WHEN 'title' THEN v.title WHEN 'body' THEN v.body END")} AS toks
  FROM versions v JOIN fields f ON f.index_id = v.index_id AND f.indexed
),
post AS (
  SELECT index_id, commit_id, doc_id, field, term, count(*) AS tf, any_value(dl) AS dl
  FROM (SELECT index_id, commit_id, doc_id, field, len(toks) AS dl, unnest(toks) AS term FROM vtok)
  GROUP BY index_id, commit_id, doc_id, field, term
),
matched AS (
  SELECT s.request_id, s.index_id, s.doc_id, s.commit_id, p.field, p.term, p.tf, p.dl
  FROM snap s
  JOIN post p ON p.index_id = s.index_id AND p.commit_id = s.commit_id AND p.doc_id = s.doc_id
  JOIN qterms q ON q.request_id = s.request_id AND q.term = p.term
),
dfs AS (
  SELECT request_id, field, term, count(*) AS df FROM matched GROUP BY ALL
),
parts AS (
  SELECT m.*, d.df, st.n_docs,
         (CASE m.field WHEN 'title' THEN st.title_tokens WHEN 'body' THEN st.body_tokens ELSE 0 END)::DOUBLE
           / st.n_docs AS avgdl
  FROM matched m JOIN dfs d USING (request_id, field, term) JOIN snapstats st USING (request_id)
),
contrib AS (
  SELECT *, ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * tf * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS contribution
  FROM parts
),
scores AS (
  SELECT request_id, any_value(index_id) AS index_id, doc_id, any_value(commit_id) AS commit_id,
         sum(contribution) AS raw_score, round(sum(contribution), 6) AS score,
         count(DISTINCT term) AS matched_terms
  FROM contrib GROUP BY request_id, doc_id
),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.request_id ORDER BY s.score DESC, s.doc_id) AS rank
  FROM scores s
),
hits AS (
  SELECT k.* FROM ranked k JOIN reqs r USING (request_id) WHERE k.rank <= coalesce(r.top_k, 10)
)"""
