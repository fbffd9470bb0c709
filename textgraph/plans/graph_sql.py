"""DuckDB statements stating what the friend-graph jobs return (table ``friend_lists``)."""

from __future__ import annotations

from textgraph.plans.sql_common import unit_hash_sql

_EDGES = """
pieces AS (
  SELECT user_id, unnest(range(len(ps))) AS i, unnest(ps) AS p
  FROM (SELECT user_id, string_split(coalesce(friends, ''), ',') AS ps FROM friend_lists)
),
valid AS (
  SELECT user_id, i, TRY_CAST(trim(p) AS BIGINT) AS f
  FROM pieces WHERE regexp_full_match(trim(p), '[0-9]+')
),
firsts AS (
  SELECT user_id, f, min(i) AS i FROM valid
  WHERE f IS NOT NULL AND f <> user_id GROUP BY user_id, f
),
edges AS (SELECT user_id AS src, f AS dst FROM firsts),
paths AS (
  SELECT a.src AS user_id, a.dst AS via_id, b.dst AS candidate_id
  FROM edges a JOIN edges b ON a.dst = b.src WHERE a.src <> b.dst
),
counts AS (
  SELECT user_id, candidate_id, count(*) AS mutual_count FROM paths GROUP BY user_id, candidate_id
),
open_counts AS (
  SELECT c.* FROM counts c
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = c.user_id AND e.dst = c.candidate_id)
),
recs AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
             ORDER BY mutual_count DESC, candidate_id) AS INTEGER) AS rank,
           candidate_id, mutual_count
    FROM open_counts) WHERE rank <= 10
)"""



def edge_ctes(kept: str) -> str:
    """The same CTEs over only those friendships (user ``user_id`` lists ``f``) that ``kept`` accepts."""
    return _EDGES.replace("AS dst FROM firsts)", f"AS dst FROM firsts WHERE {kept})")


_PAIR_HASH = unit_hash_sql("least(user_id, f) || ':' || greatest(user_id, f)")

RECOMMENDATION_QUALITY_SQL = f"""WITH {edge_ctes(f"{_PAIR_HASH} >= 0.1")},
hidden AS (SELECT user_id, f AS candidate_id FROM firsts WHERE {_PAIR_HASH} < 0.1),
hits AS (SELECT rank, h.user_id IS NOT NULL AS hit FROM recs LEFT JOIN hidden h USING (user_id, candidate_id)),
counted AS (
  SELECT CAST(k AS INTEGER) AS k, count(rank) AS n_recommended, count(*) FILTER (WHERE hit) AS n_hits
  FROM range(1, 11) r(k) LEFT JOIN hits ON rank <= k GROUP BY k
)
SELECT *, n_hits / nullif(n_recommended, 0) AS precision,
       n_hits / nullif((SELECT count(*) FROM hidden), 0) AS recall
FROM counted"""

PARSED_FRIENDS_SQL = f"""WITH {_EDGES}
SELECT l.user_id,
       coalesce((SELECT list(f ORDER BY i) FROM firsts x WHERE x.user_id = l.user_id),
                CAST([] AS BIGINT[])) AS friends
FROM friend_lists l"""

EDGES_SQL = f"WITH {_EDGES} SELECT src, dst FROM edges"

REVERSE_ADJACENCY_SQL = f"""WITH {_EDGES}
SELECT dst, list(src ORDER BY src) AS sources, count(*) AS n_sources FROM edges GROUP BY dst"""

TWO_HOP_PATHS_SQL = f"WITH {_EDGES} SELECT user_id, via_id, candidate_id FROM paths"

MUTUAL_COUNTS_SQL = f"WITH {_EDGES} SELECT user_id, candidate_id, mutual_count FROM counts"

OPEN_MUTUAL_COUNTS_SQL = f"WITH {_EDGES} SELECT user_id, candidate_id, mutual_count FROM open_counts"

RECOMMENDATIONS_SQL = f"WITH {_EDGES} SELECT user_id, rank, candidate_id, mutual_count FROM recs"

RECOMMENDATION_LISTS_SQL = f"""WITH {_EDGES}
SELECT l.user_id,
       coalesce((SELECT list(candidate_id ORDER BY rank) FROM recs r WHERE r.user_id = l.user_id),
                CAST([] AS BIGINT[])) AS candidates
FROM friend_lists l"""

_SAMPLE = f"""
scored AS (SELECT user_id, {unit_hash_sql('user_id')} AS u FROM friend_lists),
sample AS (
  SELECT CAST(row_number() OVER (ORDER BY u, user_id) AS INTEGER) AS pick, user_id, u
  FROM scored WHERE u < 0.1 ORDER BY u, user_id LIMIT 10
)"""

SAMPLED_USERS_SQL = f"WITH {_SAMPLE} SELECT pick, user_id, u FROM sample"

SAMPLED_RECOMMENDATION_LISTS_SQL = f"""WITH {_EDGES}, {_SAMPLE}
SELECT s.user_id,
       coalesce((SELECT list(candidate_id ORDER BY rank) FROM recs r WHERE r.user_id = s.user_id),
                CAST([] AS BIGINT[])) AS candidates
FROM sample s"""

MUTUAL_FRIEND_LISTS_SQL = f"""WITH {_EDGES}
SELECT r.user_id, r.candidate_id, r.rank, list(p.via_id ORDER BY p.via_id) AS mutual_ids
FROM recs r JOIN paths p USING (user_id, candidate_id)
GROUP BY r.user_id, r.candidate_id, r.rank"""

MOST_LISTED_SQL = f"""WITH {_EDGES},
listed AS (SELECT dst AS user_id, count(*) AS n_listed_by FROM edges GROUP BY dst),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY n_listed_by DESC, user_id) AS INTEGER) AS rank,
         user_id, n_listed_by
  FROM listed ORDER BY n_listed_by DESC, user_id LIMIT 100
),
deg AS (
  SELECT l.user_id, (SELECT count(*) FROM firsts x WHERE x.user_id = l.user_id) AS n
  FROM friend_lists l
)
SELECT t.rank, t.user_id, t.n_listed_by, d.user_id IS NOT NULL AS has_row,
       coalesce(d.n, 0) AS n_friends
FROM top t LEFT JOIN deg d USING (user_id)"""

FRIEND_LIST_ISSUES_SQL = """
WITH rows AS (
  SELECT user_id, friends, string_split(friends, ',') AS pieces FROM friend_lists
),
checked AS (
  SELECT user_id, friends, pieces,
         list_transform(
           list_filter(pieces, lambda p: regexp_full_match(trim(p), '[0-9]+')),
           lambda p: TRY_CAST(trim(p) AS BIGINT)) AS ids
  FROM rows
),
unknown AS (
  SELECT DISTINCT c.user_id
  FROM (SELECT user_id, unnest(ids) AS f FROM checked) c
  WHERE c.f NOT IN (SELECT user_id FROM friend_lists)
)
SELECT c.user_id,
       CAST(coalesce(len(list_filter(list_distinct(ids), lambda i: i <> c.user_id)), 0) AS BIGINT)
         AS n_friends,
       list_sort(list_filter([
         CASE WHEN friends IS NULL THEN 'no_list' END,
         CASE WHEN friends IS NOT NULL AND len(list_filter(pieces, lambda p: p <> '')) = 0
              THEN 'empty' END,
         CASE WHEN len(list_filter(pieces, lambda p: p <> trim(p))) > 0 THEN 'spaces' END,
         CASE WHEN len(pieces) > 1 AND len(list_filter(pieces, lambda p: p = '')) > 0
              THEN 'blank_piece' END,
         CASE WHEN len(list_filter(pieces, lambda p: trim(p) <> ''
                   AND NOT regexp_full_match(trim(p), '[0-9]+'))) > 0 THEN 'bad_id' END,
         CASE WHEN list_contains(ids, c.user_id) THEN 'self' END,
         CASE WHEN len(ids) > len(list_distinct(ids)) THEN 'repeat' END,
         CASE WHEN u.user_id IS NOT NULL THEN 'unknown_friend' END
       ], lambda x: x IS NOT NULL)) AS issues
FROM checked c LEFT JOIN unknown u USING (user_id)
"""
