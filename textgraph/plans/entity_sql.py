"""DuckDB statements stating what the entity jobs return.

They read ``book_lines`` and ``tag_lexicon``. Being single-node, they number
sentences and tokens with plain windows over each book.
"""

from __future__ import annotations

from textgraph.operators.entities import SENTENCE_END_PATTERN
from textgraph.plans.sql_common import sql_string, word_tokens_sql

_WORDS = f"""
lines AS (
  SELECT book_id, line_no, min(line) AS line FROM book_lines GROUP BY book_id, line_no
),
split AS (
  SELECT book_id, line_no, list_filter(string_split(line, ' '), lambda w: w <> '') AS ws
  FROM lines
),
words AS (
  SELECT book_id, line_no, unnest(range(len(ws))) AS pos, unnest(ws) AS word FROM split
),
abbrev AS (SELECT DISTINCT lower(word) AS abbr FROM tag_lexicon WHERE abbreviation),
flagged AS (
  SELECT w.*,
         regexp_matches(word, {sql_string(SENTENCE_END_PATTERN)})
           AND NOT (word LIKE '%.' AND lower(left(word, length(word) - 1)) IN (SELECT abbr FROM abbrev))
           AS is_end,
         len({word_tokens_sql('word')}) AS n_tok
  FROM words w
),
numbered AS (
  SELECT *,
         coalesce(sum(CAST(is_end AS BIGINT)) OVER (PARTITION BY book_id ORDER BY line_no, pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sent_no,
         coalesce(sum(n_tok) OVER (PARTITION BY book_id ORDER BY line_no, pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS tok_start
  FROM flagged
)"""

_TOKENS = f"""{_WORDS},
word_toks AS (
  SELECT book_id, sent_no, tok_start, {word_tokens_sql('word')} AS toks FROM numbered
),
toks0 AS (
  SELECT book_id, sent_no, tok_start + unnest(range(len(toks))) AS g, unnest(toks) AS token
  FROM word_toks
),
tokens AS (
  SELECT book_id, sent_no, CAST(g - min(g) OVER (PARTITION BY book_id, sent_no) AS INTEGER) AS pos,
         token, g
  FROM toks0
),
inside AS (
  SELECT DISTINCT token FROM tokens WHERE pos > 0 AND regexp_matches(token, '^\\p{{Lu}}')
),
lex AS (SELECT lower(word) AS lw, min(tag) AS lt FROM tag_lexicon GROUP BY lower(word)),
tagged AS (
  SELECT t.book_id, t.sent_no, t.pos, t.token, t.g,
         CASE WHEN NOT regexp_matches(t.token, '[\\p{{L}}\\p{{N}}]') THEN '.'
              WHEN regexp_full_match(t.token, '\\p{{N}}+') THEN 'CD'
              WHEN l.lt IS NOT NULL THEN l.lt
              WHEN regexp_matches(t.token, '^\\p{{Lu}}') AND i.token IS NOT NULL THEN 'NNP'
              WHEN suffix(t.token, 'ing') THEN 'VBG'
              WHEN suffix(t.token, 'ed') THEN 'VBD'
              WHEN suffix(t.token, 'ly') THEN 'RB'
              ELSE 'NN' END AS tag
  FROM tokens t LEFT JOIN lex l ON l.lw = lower(t.token) LEFT JOIN inside i ON i.token = t.token
),
nnp AS (
  SELECT *, lag(g) OVER (PARTITION BY book_id ORDER BY g) AS prev_g FROM tagged WHERE tag = 'NNP'
),
chunks AS (
  SELECT book_id, sent_no, pos, token,
         sum(CASE WHEN pos = 0 OR prev_g IS NULL OR prev_g <> g - 1 THEN 1 ELSE 0 END)
           OVER (PARTITION BY book_id ORDER BY g) - 1 AS chunk_no,
         CASE WHEN pos = 0 OR prev_g IS NULL OR prev_g <> g - 1 THEN 'B' ELSE 'I' END AS bio,
         'NE' AS entity_type
  FROM nnp
),
mentions AS (
  SELECT book_id, chunk_no, min(sent_no) AS sent_no, string_agg(token, ' ' ORDER BY pos) AS entity
  FROM chunks GROUP BY book_id, chunk_no
)"""

BOOK_SIZES_SQL = """
WITH pairs AS (
  SELECT book_id, line_no, min(line) AS line, count(*) AS copies
  FROM book_lines GROUP BY book_id, line_no
)
SELECT book_id, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '\\s*')) AS n_blank,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeated,
       CAST(max(length(line)) AS INTEGER) AS max_line_chars
FROM pairs GROUP BY book_id
"""

WORDS_SQL = f"WITH {_WORDS} SELECT book_id, line_no, CAST(pos AS INTEGER) AS pos, word FROM words"

BOOK_TEXT_SQL = f"""WITH {_WORDS}
SELECT book_id, count(*) AS n_words, string_agg(word, ' ' ORDER BY line_no, pos) AS text
FROM words GROUP BY book_id"""

SENTENCES_SQL = f"""WITH {_WORDS}
SELECT book_id, sent_no, string_agg(word, ' ' ORDER BY line_no, pos) AS sentence
FROM numbered GROUP BY book_id, sent_no"""

TOKENS_SQL = f"WITH {_TOKENS} SELECT book_id, sent_no, pos, token FROM tokens"

TAGGED_TOKENS_SQL = f"WITH {_TOKENS} SELECT book_id, sent_no, pos, token, tag FROM tagged"

ENTITY_CHUNKS_SQL = f"""WITH {_TOKENS}
SELECT book_id, sent_no, pos, token, chunk_no, bio, entity_type FROM chunks"""

ENTITY_MENTIONS_SQL = f"WITH {_TOKENS} SELECT book_id, chunk_no, sent_no, entity FROM mentions"

RANKED_ENTITIES_SQL = f"""WITH {_TOKENS}
SELECT row_number() OVER (ORDER BY n DESC, entity) AS rank, entity, n
FROM (SELECT entity, count(*) AS n FROM mentions GROUP BY entity)"""

ENTITIES_PER_BOOK_SQL = f"""WITH {_TOKENS}
SELECT book_id, entity, n,
       row_number() OVER (PARTITION BY book_id ORDER BY n DESC, entity) AS rank
FROM (SELECT book_id, entity, count(*) AS n FROM mentions GROUP BY book_id, entity)"""

FREQUENT_ENTITIES_SQL = f"""WITH {_TOKENS},
counts AS (SELECT entity, count(*) AS est_n FROM mentions GROUP BY entity)
SELECT entity, est_n FROM counts
WHERE est_n >= 0.00075 * (SELECT count(*) FROM mentions)"""

ENTITIES_BY_TYPE_SQL = f"""WITH {_TOKENS},
votes AS (
  SELECT name, entity_type, count(*) AS v FROM entity_gazetteer
  WHERE entity_type IS NOT NULL GROUP BY name, entity_type
),
types AS (
  SELECT name, entity_type FROM votes
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY v DESC, entity_type) = 1
),
typed AS (
  SELECT coalesce(any_value(t.entity_type), 'NE') AS entity_type, entity, count(*) AS n
  FROM mentions LEFT JOIN types t ON t.name = entity GROUP BY entity
)
SELECT entity_type, row_number() OVER (PARTITION BY entity_type ORDER BY n DESC, entity) AS rank,
       entity, n
FROM typed"""

ENTITY_PAIRS_SQL = f"""WITH {_TOKENS},
named AS (SELECT DISTINCT book_id, sent_no, entity FROM mentions)
SELECT a.book_id, a.entity AS entity_a, b.entity AS entity_b, count(*) AS n
FROM named a JOIN named b ON a.book_id = b.book_id AND a.sent_no = b.sent_no AND a.entity < b.entity
GROUP BY ALL"""


MERGED_NAMES_SQL = f"""WITH {_TOKENS},
names AS (SELECT book_id, entity, count(*) AS n FROM mentions GROUP BY ALL),
parts AS (
  SELECT a.book_id, a.entity, b.entity AS name
  FROM names a JOIN names b ON a.book_id = b.book_id AND a.entity <> b.entity
    AND contains(' ' || b.entity || ' ', ' ' || a.entity || ' ')
),
short AS (
  SELECT book_id, entity, min(name) AS full_name FROM parts p
  WHERE NOT EXISTS (FROM parts q WHERE q.book_id = p.book_id AND q.entity = p.name)
  GROUP BY ALL HAVING count(*) = 1
)
SELECT book_id, coalesce(full_name, entity) AS name, CAST(sum(n) AS BIGINT) AS n,
       coalesce(list(entity ORDER BY entity) FILTER (WHERE full_name IS NOT NULL), []) AS short_forms
FROM names LEFT JOIN short USING (book_id, entity) GROUP BY 1, 2"""

ABBREVIATIONS_SQL = f"""WITH {_WORDS},
bare AS (
  SELECT regexp_replace(lower(word), '^[^\\p{{L}}\\p{{N}}.]+|[^\\p{{L}}\\p{{N}}.]+$', '', 'g') AS w
  FROM words
),
counts AS (
  SELECT regexp_replace(w, '\\.$', '') AS word, count(*) FILTER (WHERE w LIKE '%.') AS a,
         count(*) FILTER (WHERE w NOT LIKE '%.') AS b
  FROM bare WHERE regexp_matches(w, '\\p{{L}}') GROUP BY 1
),
likely AS (
  SELECT *, (SELECT sum(a) / sum(a + b) FROM counts) AS p,
         length(replace(word, '.', '')) AS l, 1 + length(word) - length(replace(word, '.', '')) AS d
  FROM counts WHERE a > 0
),
scored AS (
  SELECT word, a AS n_period, b AS n_plain,
         2 * (a * ln(0.99) - a * ln(p) + CASE WHEN b > 0 THEN b * ln(0.01) - b * ln(1 - p) ELSE 0 END)
         * d * exp(-l) * pow(l, -b) AS score
  FROM likely
)
SELECT * FROM scored WHERE score >= 0.3"""
