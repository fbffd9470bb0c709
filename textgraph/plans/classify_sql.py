"""DuckDB statements stating what the classification jobs return (table ``sms_messages``)."""

from __future__ import annotations

from textgraph.plans.sql_common import message_terms_sql, unit_hash_sql

_PREP = f"""
usable AS (SELECT * FROM sms_messages WHERE category IS NOT NULL AND message IS NOT NULL),
label_counts AS (SELECT category AS label, count(*) AS n FROM usable GROUP BY category),
labels AS (
  SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS label_idx
  FROM label_counts
),
labelled AS (
  SELECT u.msg_id, u.category AS label, l.label_idx, {message_terms_sql('u.message')} AS terms
  FROM usable u JOIN labels l ON l.label = u.category
),
examples AS (SELECT * FROM labelled WHERE label_idx < 2 AND len(terms) > 0),
split AS (
  SELECT *, {unit_hash_sql('msg_id')} AS u,
         CASE WHEN {unit_hash_sql('msg_id')} < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM examples
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
train_terms AS (SELECT label_idx, unnest(terms) AS term FROM train),
class_terms AS (SELECT label_idx, term, count(*) AS n FROM train_terms GROUP BY label_idx, term),
vocab AS (SELECT DISTINCT term FROM train_terms),
v AS (SELECT count(*) AS v FROM vocab),
priors AS (
  SELECT label_idx, count(*) AS n_docs, count(*) / (SELECT count(*) FROM train) AS prior
  FROM train GROUP BY label_idx
),
tokens AS (SELECT label_idx, sum(n) AS t FROM class_terms GROUP BY label_idx),
grid AS (SELECT term, c AS label_idx FROM vocab, (VALUES (0), (1)) AS cls(c)),
model AS (
  SELECT g.label_idx, g.term, coalesce(ct.n, 0) AS n, coalesce(p.n_docs, 0) AS n_docs,
         coalesce(p.prior, 0.0) AS prior,
         (coalesce(ct.n, 0) + 1) / (coalesce(p.n_docs, 0) + (SELECT v FROM v)) AS prob,
         (coalesce(ct.n, 0) + 1) / (coalesce(tk.t, 0) + (SELECT v FROM v)) AS prob_tokens
  FROM grid g
  LEFT JOIN class_terms ct ON ct.label_idx = g.label_idx AND ct.term = g.term
  LEFT JOIN priors p ON p.label_idx = g.label_idx
  LEFT JOIN tokens tk ON tk.label_idx = g.label_idx
),
test_terms AS (SELECT msg_id, unnest(terms) AS term FROM test),
sums AS (
  SELECT t.msg_id,
         sum(CASE WHEN m.label_idx = 0 THEN ln(m.prob) END) AS s0,
         sum(CASE WHEN m.label_idx = 1 THEN ln(m.prob) END) AS s1,
         sum(CASE WHEN m.label_idx = 0 THEN ln(m.prob_tokens) END) AS t0,
         sum(CASE WHEN m.label_idx = 1 THEN ln(m.prob_tokens) END) AS t1
  FROM test_terms t JOIN model m ON m.term = t.term GROUP BY t.msg_id
),
lp AS (
  SELECT max(CASE WHEN label_idx = 0 THEN ln(prior) END) AS p0,
         max(CASE WHEN label_idx = 1 THEN ln(prior) END) AS p1
  FROM priors
),
scores AS (
  SELECT t.msg_id, t.label_idx,
         lp.p0 + coalesce(s.s0, 0.0) AS score_0, lp.p1 + coalesce(s.s1, 0.0) AS score_1,
         lp.p0 + coalesce(s.t0, 0.0) AS tscore_0, lp.p1 + coalesce(s.t1, 0.0) AS tscore_1
  FROM test t CROSS JOIN lp LEFT JOIN sums s USING (msg_id)
),
preds AS (
  SELECT *, CASE WHEN round(score_0, 9) > round(score_1, 9) THEN 0 ELSE 1 END AS prediction,
         CASE WHEN round(tscore_0, 9) > round(tscore_1, 9) THEN 0 ELSE 1 END AS tprediction
  FROM scores
)"""

MESSAGE_STATUS_SQL = """
SELECT msg_id, category, message,
       CASE WHEN category IS NULL THEN 'null_label'
            WHEN message IS NULL THEN 'null_message'
            WHEN category NOT IN ('ham', 'spam') THEN 'bad_label'
            WHEN NOT regexp_matches(message, '[^ ]') THEN 'empty_message'
            ELSE 'ok' END AS status
FROM sms_messages
"""

LABEL_INDEX_SQL = f"WITH {_PREP} SELECT label, n, label_idx FROM labels"

MESSAGE_TOKENS_SQL = """
SELECT msg_id, regexp_extract_all(lower(message), '[a-z_]+', 0) AS tokens
FROM sms_messages WHERE message IS NOT NULL
"""

MESSAGE_TERMS_SQL = f"""
SELECT msg_id, {message_terms_sql('message')} AS terms FROM sms_messages WHERE message IS NOT NULL
"""

PREPARED_EXAMPLES_SQL = f"WITH {_PREP} SELECT msg_id, label, label_idx, terms FROM examples"

FILTER_REASONS_SQL = f"""WITH {_PREP}
SELECT msg_id, label_idx,
       label_idx < 2 AND len(terms) > 0 AS kept,
       CASE WHEN label_idx >= 2 THEN 'rare_label' WHEN len(terms) = 0 THEN 'no_terms' END AS reason
FROM labelled"""

TRAIN_TEST_SPLIT_SQL = f"WITH {_PREP} SELECT msg_id, label_idx, u, split FROM split"

TEST_ROW_IDS_SQL = f"""WITH {_PREP}
SELECT row_number() OVER (ORDER BY msg_id) - 1 AS row_id, msg_id, label_idx FROM test"""

CLASS_PRIORS_SQL = f"WITH {_PREP} SELECT label_idx, n_docs, prior FROM priors"

VOCABULARY_SQL = f"WITH {_PREP} SELECT term, (SELECT v FROM v) AS v FROM vocab"

CLASS_TERM_COUNTS_SQL = f"WITH {_PREP} SELECT label_idx, term, n FROM class_terms"

LABELED_TERMS_SQL = f"""WITH {_PREP}
SELECT msg_id, CAST(unnest(range(len(terms))) AS INTEGER) AS pos, label_idx, unnest(terms) AS term
FROM examples"""

TEST_INVERTED_INDEX_SQL = f"""WITH {_PREP}
SELECT term, list(msg_id ORDER BY msg_id) AS msg_ids, count(*) AS n FROM test_terms GROUP BY term"""

NB_MODEL_SQL = f"WITH {_PREP} SELECT label_idx, term, n, n_docs, prior, prob FROM model"

NB_SCORES_SQL = f"""WITH {_PREP}
SELECT msg_id, 0 AS class_idx, score_0 AS log_score FROM scores
UNION ALL
SELECT msg_id, 1 AS class_idx, score_1 AS log_score FROM scores"""

NB_PREDICTIONS_SQL = f"""WITH {_PREP}
SELECT msg_id, label_idx, prediction, prediction = label_idx AS correct FROM preds"""

CLASSIFIED_MESSAGES_SQL = f"""WITH {_PREP}
SELECT msg_id, label_idx, score_0, score_1, prediction FROM preds"""

TEXTBOOK_CLASSIFIED_MESSAGES_SQL = f"""WITH {_PREP}
SELECT msg_id, label_idx, tscore_0 AS score_0, tscore_1 AS score_1, tprediction AS prediction
FROM preds"""

HOLDOUT_ACCURACY_SQL = f"""WITH {_PREP}
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label_idx) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE prediction = label_idx) / count(*) END AS accuracy
FROM preds"""

CONFUSION_MATRIX_SQL = f"""WITH {_PREP}
SELECT a.label_idx, p.prediction, count(x.msg_id) AS n
FROM (VALUES (0), (1)) a(label_idx) CROSS JOIN (VALUES (0), (1)) p(prediction)
LEFT JOIN preds x ON x.label_idx = a.label_idx AND x.prediction = p.prediction
GROUP BY a.label_idx, p.prediction"""

TOP_CLASS_TERMS_SQL = f"""WITH {_PREP},
wide AS (
  SELECT term,
         max(CASE WHEN label_idx = 0 THEN ln(prob) END) AS lp0,
         max(CASE WHEN label_idx = 1 THEN ln(prob) END) AS lp1,
         max(CASE WHEN label_idx = 0 THEN n END) AS n0,
         max(CASE WHEN label_idx = 1 THEN n END) AS n1
  FROM model GROUP BY term
),
ratios AS (
  SELECT 0 AS label_idx, term, lp0 - lp1 AS log_ratio, n0 AS n FROM wide
  UNION ALL
  SELECT 1 AS label_idx, term, lp1 - lp0 AS log_ratio, n1 AS n FROM wide
)
SELECT * FROM (
  SELECT label_idx, CAST(row_number() OVER (PARTITION BY label_idx
           ORDER BY round(log_ratio, 9) DESC, term) AS INTEGER) AS rank, term, log_ratio, n
  FROM ratios) WHERE rank <= 20"""

SCORED_MESSAGES_SQL = f"""WITH {_PREP},
all_terms AS (
  SELECT msg_id, {message_terms_sql('message')} AS terms FROM sms_messages WHERE message IS NOT NULL
),
all_sums AS (
  SELECT a.msg_id,
         sum(CASE WHEN m.label_idx = 0 THEN ln(m.prob) END) AS s0,
         sum(CASE WHEN m.label_idx = 1 THEN ln(m.prob) END) AS s1
  FROM (SELECT msg_id, unnest(terms) AS term FROM all_terms) a
  JOIN model m ON m.term = a.term GROUP BY a.msg_id
),
all_scores AS (
  SELECT a.msg_id, lp.p0 + coalesce(s.s0, 0.0) AS score_0, lp.p1 + coalesce(s.s1, 0.0) AS score_1
  FROM all_terms a CROSS JOIN lp LEFT JOIN all_sums s USING (msg_id)
),
all_preds AS (
  SELECT *, CASE WHEN round(score_0, 9) > round(score_1, 9) THEN 0 ELSE 1 END AS prediction
  FROM all_scores
)
SELECT p.msg_id, p.score_0, p.score_1, p.prediction, l.label
FROM all_preds p LEFT JOIN labels l ON l.label_idx = p.prediction"""

SMOOTHING_SWEEP_SQL = f"""WITH {_PREP},
alphas AS (SELECT * FROM (VALUES (0.1), (0.5), (1.0), (2.0), (5.0)) a(alpha)),
swept AS (
  SELECT a.alpha, g.label_idx, g.term,
         (coalesce(ct.n, 0) + a.alpha) / (coalesce(p.n_docs, 0) + a.alpha * (SELECT v FROM v)) AS prob
  FROM grid g CROSS JOIN alphas a
  LEFT JOIN class_terms ct ON ct.label_idx = g.label_idx AND ct.term = g.term
  LEFT JOIN priors p ON p.label_idx = g.label_idx
),
swept_sums AS (
  SELECT m.alpha, t.msg_id,
         sum(CASE WHEN m.label_idx = 0 THEN ln(m.prob) END) AS s0,
         sum(CASE WHEN m.label_idx = 1 THEN ln(m.prob) END) AS s1
  FROM test_terms t JOIN swept m ON m.term = t.term GROUP BY m.alpha, t.msg_id
),
swept_preds AS (
  SELECT a.alpha, t.msg_id, t.label_idx,
         CASE WHEN round(lp.p0 + coalesce(s.s0, 0.0), 9) > round(lp.p1 + coalesce(s.s1, 0.0), 9)
              THEN 0 ELSE 1 END AS prediction
  FROM test t CROSS JOIN alphas a CROSS JOIN lp
  LEFT JOIN swept_sums s ON s.alpha = a.alpha AND s.msg_id = t.msg_id
)
SELECT CAST(alpha AS DOUBLE) AS alpha, count(*) AS n,
       count(*) FILTER (WHERE prediction = label_idx) AS n_correct,
       count(*) FILTER (WHERE prediction = label_idx) / count(*) AS accuracy
FROM swept_preds GROUP BY alpha"""

_FOLDED = f"""{_PREP},
folded AS (SELECT *, CAST(floor(5 * {unit_hash_sql('msg_id')}) AS INTEGER) AS fold FROM examples),
folds AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) f(f)),
cv_train AS (SELECT f.f, x.* FROM folded x JOIN folds f ON x.fold <> f.f),
cv_terms AS (SELECT f, label_idx, unnest(terms) AS term FROM cv_train),
cv_counts AS (SELECT f, label_idx, term, count(*) AS n FROM cv_terms GROUP BY ALL),
cv_vocab AS (SELECT DISTINCT f, term FROM cv_terms),
cv_v AS (SELECT f, count(*) AS v FROM cv_vocab GROUP BY f),
cv_docs AS (SELECT f, label_idx, count(*) AS n_docs FROM cv_train GROUP BY ALL),
cv_total AS (SELECT f, count(*) AS total FROM cv_train GROUP BY f),
cv_model AS (
  SELECT g.f, c.c AS label_idx, g.term,
         (coalesce(ct.n, 0) + 1) / (coalesce(d.n_docs, 0) + vv.v) AS prob
  FROM cv_vocab g CROSS JOIN (VALUES (0), (1)) c(c)
  JOIN cv_v vv ON vv.f = g.f
  LEFT JOIN cv_counts ct ON ct.f = g.f AND ct.label_idx = c.c AND ct.term = g.term
  LEFT JOIN cv_docs d ON d.f = g.f AND d.label_idx = c.c
),
cv_lp AS (
  SELECT t.f,
         max(CASE WHEN d.label_idx = 0 THEN ln(d.n_docs / t.total) END) AS p0,
         max(CASE WHEN d.label_idx = 1 THEN ln(d.n_docs / t.total) END) AS p1
  FROM cv_total t JOIN cv_docs d ON d.f = t.f GROUP BY t.f
),
cv_test_terms AS (SELECT fold AS f, msg_id, unnest(terms) AS term FROM folded),
cv_sums AS (
  SELECT t.f, t.msg_id,
         sum(CASE WHEN m.label_idx = 0 THEN ln(m.prob) END) AS s0,
         sum(CASE WHEN m.label_idx = 1 THEN ln(m.prob) END) AS s1
  FROM cv_test_terms t JOIN cv_model m ON m.f = t.f AND m.term = t.term GROUP BY t.f, t.msg_id
),
cv_scores AS (
  SELECT x.fold, x.msg_id, x.label, x.label_idx, lp.p0 + coalesce(s.s0, 0.0) AS score_0,
         lp.p1 + coalesce(s.s1, 0.0) AS score_1
  FROM folded x JOIN cv_lp lp ON lp.f = x.fold
  LEFT JOIN cv_sums s ON s.f = x.fold AND s.msg_id = x.msg_id
)"""

CROSS_VALIDATION_SQL = f"""WITH {_FOLDED},
cv_preds AS (
  SELECT fold, label_idx,
         CASE WHEN round(score_0, 9) > coalesce(round(score_1, 9), '-inf') THEN 0 ELSE 1 END AS prediction
  FROM cv_scores
)
SELECT f.f AS fold, count(p.fold) AS n,
       count(p.fold) FILTER (WHERE p.prediction = p.label_idx) AS n_correct,
       CASE WHEN count(p.fold) = 0 THEN NULL
            ELSE count(p.fold) FILTER (WHERE p.prediction = p.label_idx) / count(p.fold) END AS accuracy
FROM folds f LEFT JOIN cv_preds p ON p.fold = f.f GROUP BY f.f"""

DOUBTFUL_LABELS_SQL = f"""WITH {_FOLDED},
doubts AS (
  SELECT *, round(CASE label_idx WHEN 0 THEN score_1 - score_0 ELSE score_0 - score_1 END, 6) AS doubt
  FROM cv_scores
)
SELECT msg_id, d.label, l.label AS suggested, doubt
FROM doubts d JOIN labels l ON l.label_idx = 1 - d.label_idx WHERE doubt > 0"""

CUTOFF_CURVE_SQL = f"""WITH {_PREP},
leads AS (SELECT label_idx, round(score_1 - score_0, 6) AS cutoff FROM preds),
cutoffs AS (SELECT DISTINCT cutoff FROM leads),
flagged AS (
  SELECT c.cutoff, count(*) AS n_flagged, count(*) FILTER (WHERE label_idx = 1) AS n_caught,
         count(*) FILTER (WHERE label_idx = 0) AS n_blocked
  FROM cutoffs c JOIN leads l ON l.cutoff >= c.cutoff GROUP BY c.cutoff
)
SELECT *, n_caught / n_flagged AS precision,
       n_caught / nullif((SELECT count(*) FROM leads WHERE label_idx = 1), 0) AS recall
FROM flagged"""

LEARNED_MODEL_SQL = f"""WITH {_PREP},
terms AS (SELECT label_idx, unnest(terms) AS term FROM examples),
words AS (SELECT DISTINCT term FROM terms),
classes AS (SELECT label_idx, label, count(*) AS n_docs FROM examples GROUP BY ALL),
counts AS (SELECT label_idx, term, count(*) AS n FROM terms GROUP BY ALL)
SELECT label_idx, label, term, coalesce(n, 0) AS n, n_docs,
       n_docs / (SELECT count(*) FROM examples) AS prior,
       (coalesce(n, 0) + 1) / (n_docs + (SELECT count(*) FROM words)) AS prob
FROM classes CROSS JOIN words LEFT JOIN counts USING (label_idx, term)"""

SPAM_RATES_SQL = f"""
SELECT date_trunc('hour', m.received_at) AS hour_start, count(*) AS n,
       count(*) FILTER (WHERE p.label = 'spam') AS n_spam,
       count(*) FILTER (WHERE p.label = 'spam') / count(*) AS share
FROM sms_messages m JOIN ({SCORED_MESSAGES_SQL}) p USING (msg_id)
WHERE m.received_at IS NOT NULL
GROUP BY 1"""
