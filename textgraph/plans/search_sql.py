"""DuckDB statements stating what the search jobs return.

Each constant is one SELECT over the tables ``plot_summaries``, ``movie_metadata`` and
``search_queries``; tests run them next to the Spark jobs and compare rows.
"""

from __future__ import annotations

from textgraph.plans.sql_common import index_terms_sql, word_tokens_sql

def corpus_ctes(source: str) -> str:
    """The index CTEs over any table shaped like ``plot_summaries``."""
    return _CORPUS.replace("plot_summaries", source)


_CORPUS = f"""
docs AS (
  SELECT DISTINCT movie_id, summary FROM plot_summaries WHERE summary IS NOT NULL
),
corpus_n AS (SELECT count(DISTINCT movie_id) AS n_docs FROM plot_summaries),
doc_terms AS (SELECT movie_id, unnest({index_terms_sql('summary')}) AS term FROM docs),
tf AS (SELECT movie_id, term, count(*) AS tf FROM doc_terms GROUP BY movie_id, term),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idf AS (SELECT term, df, ln((SELECT n_docs FROM corpus_n) / df) AS idf FROM dfs),
w AS (SELECT movie_id, term, tf, df, idf, tf * idf AS weight FROM tf JOIN idf USING (term)),
norms AS (SELECT movie_id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY movie_id),
idx AS (
  SELECT w.*, CASE WHEN norm > 0 THEN weight / norm ELSE 0.0 END AS unit_weight
  FROM w JOIN norms USING (movie_id)
)"""

_QUERIES = f"""{_CORPUS},
q_terms AS (SELECT query_id, unnest({index_terms_sql('query')}) AS term FROM search_queries),
q_tf AS (SELECT query_id, term, count(*) AS qtf FROM q_terms GROUP BY query_id, term),
q_w AS (SELECT query_id, term, qtf, qtf * idf AS weight FROM q_tf JOIN idf USING (term)),
q_norms AS (SELECT query_id, sqrt(sum(weight * weight)) AS norm FROM q_w GROUP BY query_id),
qvec AS (
  SELECT q_w.*, CASE WHEN norm > 0 THEN weight / norm ELSE 0.0 END AS unit_weight
  FROM q_w JOIN q_norms USING (query_id)
),
routes AS (
  SELECT q.query_id, coalesce(c.n, 0) AS n_terms,
         CASE WHEN coalesce(c.n, 0) = 0 THEN 'unmatched' WHEN c.n = 1 THEN 'single'
              ELSE 'multi' END AS route
  FROM search_queries q
  LEFT JOIN (SELECT query_id, count(*) AS n FROM qvec GROUP BY query_id) c USING (query_id)
),
single_scores AS (
  SELECT v.query_id, i.movie_id, i.weight AS score
  FROM qvec v JOIN routes r ON r.query_id = v.query_id AND r.route = 'single'
  JOIN idx i ON i.term = v.term
),
cosine AS (
  SELECT v.query_id, i.movie_id, sum(v.unit_weight * i.unit_weight) AS score
  FROM qvec v JOIN routes r ON r.query_id = v.query_id AND r.route = 'multi'
  JOIN idx i ON i.term = v.term
  GROUP BY v.query_id, i.movie_id
),
term_hits AS (
  SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id
             ORDER BY round(score, 9) DESC, CAST(movie_id AS VARCHAR) DESC) AS INTEGER) AS rank,
           movie_id, score
    FROM single_scores) WHERE rank <= 10
),
cosine_hits AS (
  SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id
             ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank,
           movie_id, score
    FROM cosine) WHERE rank <= 10
),
titles AS (
  SELECT movie_id, min(title) AS title, count(DISTINCT title) AS n_titles
  FROM movie_metadata GROUP BY movie_id
),
hits AS (
  SELECT h.query_id, q.query, r.route, h.rank, h.movie_id, t.title, h.score
  FROM (SELECT * FROM term_hits UNION ALL SELECT * FROM cosine_hits) h
  JOIN search_queries q USING (query_id)
  JOIN routes r USING (query_id)
  LEFT JOIN titles t USING (movie_id)
)"""

INDEX_TERMS_SQL = f"""
SELECT movie_id, summary, {index_terms_sql('summary')} AS terms
FROM (SELECT DISTINCT movie_id, summary FROM plot_summaries)
"""

CORPUS_SIZE_SQL = """
SELECT count(DISTINCT movie_id) AS n_docs, count(*) AS n_rows FROM plot_summaries
"""

TERM_FREQUENCY_SQL = f"WITH {_CORPUS} SELECT movie_id, term, tf FROM tf"

DOCUMENT_FREQUENCY_SQL = f"WITH {_CORPUS} SELECT term, df FROM dfs"

INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {_CORPUS} SELECT term, df, idf FROM idf"

TFIDF_WEIGHTS_SQL = f"WITH {_CORPUS} SELECT movie_id, term, weight FROM w"

NORMALIZED_VECTORS_SQL = f"WITH {_CORPUS} SELECT movie_id, term, unit_weight FROM idx"

SEARCH_INDEX_SQL = f"""WITH {_CORPUS}
SELECT movie_id, term, tf, df, idf, weight, unit_weight FROM idx"""

PHRASE_HITS_SQL = f"""WITH
phrases AS (
  SELECT DISTINCT list_transform({word_tokens_sql('name')}, lambda t: lower(t)) AS p FROM entity_gazetteer
),
texts AS (SELECT DISTINCT movie_id, summary FROM plot_summaries WHERE summary IS NOT NULL),
tokens AS (
  SELECT movie_id, list_transform({word_tokens_sql('summary')}, lambda t: lower(t)) AS t FROM texts
),
places AS (SELECT movie_id, t, unnest(range(1, len(t) + 1)) AS i FROM tokens)
SELECT array_to_string(p, ' ') AS phrase, movie_id, count(*) AS n
FROM places JOIN phrases ON t[i] = p[1] AND t[i:i + len(p) - 1] = p GROUP BY ALL"""

SIMILAR_DOCUMENTS_SQL = f"""WITH {_CORPUS},
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.unit_weight * b.unit_weight) AS score
  FROM idx a JOIN idx b ON a.term = b.term AND a.movie_id <> b.movie_id GROUP BY ALL
)
SELECT * FROM (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id
           ORDER BY round(score, 9) DESC, similar_id) AS INTEGER) AS rank, similar_id, score
  FROM pairs) WHERE rank <= 10"""

DOCUMENT_KEYWORDS_SQL = f"""WITH {_CORPUS}
SELECT * FROM (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id
           ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS rank, term, weight
  FROM w) WHERE rank <= 10"""

WIDEST_TERMS_SQL = f"""WITH {_CORPUS}
SELECT term, df AS est_df FROM dfs ORDER BY df DESC, term LIMIT 100"""

VOCABULARY_BY_BAND_SQL = f"""
WITH rows AS (
  SELECT {index_terms_sql('summary')} AS terms
  FROM (SELECT DISTINCT movie_id, summary FROM plot_summaries)
),
banded AS (
  SELECT CASE WHEN len(terms) < 100 THEN 'short' WHEN len(terms) < 1000 THEN 'medium'
              ELSE 'long' END AS band, unnest(terms) AS term
  FROM rows
)
SELECT band, count(DISTINCT term) AS est_terms FROM banded GROUP BY band
UNION ALL
SELECT 'all' AS band, count(DISTINCT term) AS est_terms FROM banded
"""

PLOT_CORPUS_STATUS_SQL = """
WITH pairs AS (
  SELECT movie_id, summary, count(*) AS n_copies FROM plot_summaries GROUP BY movie_id, summary
),
texts AS (
  SELECT movie_id, count(*) AS n_texts FROM pairs WHERE summary IS NOT NULL GROUP BY movie_id
)
SELECT movie_id, summary, n_copies,
       CASE WHEN summary IS NULL THEN 'no_text'
            WHEN regexp_full_match(summary, '\\s*') THEN 'empty'
            WHEN n_texts > 1 THEN 'conflict'
            ELSE 'ok' END AS status
FROM pairs LEFT JOIN texts USING (movie_id)
"""

TITLE_LOOKUP_SQL = """
SELECT movie_id, min(title) AS title, count(DISTINCT title) AS n_titles
FROM movie_metadata GROUP BY movie_id
"""

QUERY_TERMS_SQL = f"""
SELECT query_id, query, {index_terms_sql('query')} AS terms FROM search_queries
"""

QUERY_VECTORS_SQL = f"WITH {_QUERIES} SELECT query_id, term, qtf, weight, unit_weight FROM qvec"

QUERY_ROUTES_SQL = f"WITH {_QUERIES} SELECT query_id, n_terms, route FROM routes"

SINGLE_TERM_SCORES_SQL = f"WITH {_QUERIES} SELECT query_id, movie_id, score FROM single_scores"

COSINE_SCORES_SQL = f"WITH {_QUERIES} SELECT query_id, movie_id, score FROM cosine"

TOP_TERM_HITS_SQL = f"WITH {_QUERIES} SELECT query_id, rank, movie_id, score FROM term_hits"

TOP_COSINE_HITS_SQL = f"WITH {_QUERIES} SELECT query_id, rank, movie_id, score FROM cosine_hits"

TOP_COSINE_HITS_PADDED_SQL = f"""WITH {_QUERIES},
candidates AS (
  SELECT r.query_id, d.movie_id, coalesce(c.score, 0.0) AS score
  FROM routes r
  JOIN (SELECT DISTINCT movie_id FROM idx) d ON r.route = 'multi'
  LEFT JOIN cosine c ON c.query_id = r.query_id AND c.movie_id = d.movie_id
)
SELECT * FROM (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id
           ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank, movie_id, score
  FROM candidates) WHERE rank <= 10"""

TITLED_HITS_SQL = f"""WITH {_QUERIES}
SELECT h.query_id, h.rank, h.movie_id, h.score, q.query, t.title
FROM (SELECT * FROM term_hits UNION ALL SELECT * FROM cosine_hits) h
JOIN search_queries q USING (query_id)
LEFT JOIN titles t USING (movie_id)"""

UNMATCHED_QUERIES_SQL = f"""WITH {_QUERIES}
SELECT query_id, query FROM search_queries WHERE query_id NOT IN (SELECT query_id FROM qvec)"""

SEARCH_HITS_SQL = f"""WITH {_QUERIES}
SELECT query_id, query, route, rank, movie_id, title, score FROM hits"""

SEARCH_REPORT_SQL = f"""WITH {_QUERIES},
listing AS (
  SELECT query_id,
         string_agg(CAST(rank AS VARCHAR) || ': ' || coalesce(title, CAST(movie_id AS VARCHAR)),
                    chr(10) ORDER BY rank) AS listing
  FROM hits GROUP BY query_id
)
SELECT q.query_id, q.query, r.route,
       coalesce(l.listing, 'No matches could be found for query: ' || q.query) AS report
FROM search_queries q JOIN routes r USING (query_id) LEFT JOIN listing l USING (query_id)"""

DOCUMENT_VECTORS_SQL = f"""WITH {_CORPUS}
SELECT movie_id, list({{'term': term, 'unit_weight': unit_weight}} ORDER BY term) AS vector
FROM idx GROUP BY movie_id"""

QUERY_TERM_COVERAGE_SQL = f"""WITH {_QUERIES},
asked AS (SELECT DISTINCT query_id, term FROM q_terms),
known AS (
  SELECT query_id, list({{'term': term, 'df': df}} ORDER BY term) AS terms
  FROM asked JOIN dfs USING (term) GROUP BY query_id
),
unknown AS (
  SELECT query_id, list(term ORDER BY term) AS terms
  FROM asked WHERE term NOT IN (SELECT term FROM dfs) GROUP BY query_id
)
SELECT q.query_id, r.route, coalesce(k.terms, []) AS known_terms, coalesce(u.terms, []) AS unknown_terms
FROM search_queries q JOIN routes r USING (query_id)
LEFT JOIN known k USING (query_id) LEFT JOIN unknown u USING (query_id)"""


PREDICTED_GENRES_SQL = f"""WITH {_CORPUS},
genres AS (
  SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movie_metadata)
  WHERE genre IS NOT NULL
),
examples AS (SELECT * FROM tf JOIN genres USING (movie_id)),
counts AS (SELECT genre, term, sum(tf) AS n FROM examples GROUP BY genre, term),
seen AS (SELECT DISTINCT term FROM examples),
sizes AS (
  SELECT genre, count(DISTINCT movie_id) AS m, sum(tf) AS t FROM examples GROUP BY genre
),
scores AS (
  SELECT d.movie_id, s.genre,
         any_value(ln(s.m / (SELECT sum(m) FROM sizes))) + coalesce(sum(CASE WHEN k.term IS NOT NULL THEN
           d.tf * ln((coalesce(c.n, 0) + 1) / (s.t + (SELECT count(*) FROM seen))) END), 0) AS score
  FROM tf d CROSS JOIN sizes s
  LEFT JOIN seen k ON k.term = d.term
  LEFT JOIN counts c ON c.term = d.term AND c.genre = s.genre
  WHERE d.movie_id NOT IN (SELECT movie_id FROM genres)
  GROUP BY d.movie_id, s.genre
)
SELECT movie_id, genre, score FROM scores
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 6) DESC, genre) = 1"""

QUERY_CORRECTIONS_SQL = f"""WITH {_QUERIES},
unknown AS (
  SELECT DISTINCT query_id, term FROM q_terms WHERE term NOT IN (SELECT term FROM dfs)
),
close AS (
  SELECT u.term, dfs.term AS suggestion, levenshtein(u.term, dfs.term) AS distance, df
  FROM (SELECT DISTINCT term FROM unknown) u, dfs WHERE levenshtein(u.term, dfs.term) <= 2
  QUALIFY row_number() OVER (PARTITION BY u.term ORDER BY distance, df DESC, suggestion) = 1
)
SELECT query_id, term, suggestion, CAST(distance AS INTEGER) AS distance, df
FROM unknown LEFT JOIN close USING (term)"""
