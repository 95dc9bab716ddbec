"""DuckDB statements, composed from shared common table expressions."""

# ------------------------------------------------------------------ text files
# Lines and words only depend on ASCII bytes: other bytes become '#', a character that is
# neither white space nor a letter, so line breaks, white-space runs and words are unchanged.
FILE_LINES = r"""
file_bytes AS (
  SELECT file_id, i, ('0x' || substr(hex(content), 2 * i + 1, 2))::INTEGER AS b
  FROM (SELECT file_id, content, unnest(range(octet_length(content))) AS i FROM scan_files)
),
shapes AS (
  SELECT file_id, string_agg(CASE WHEN b < 128 THEN chr(b) ELSE '#' END, '' ORDER BY i) AS shape
  FROM file_bytes GROUP BY file_id
),
lines AS (
  SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
  FROM (SELECT file_id, string_split_regex(regexp_replace(shape, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
        FROM shapes)
),
words AS (
  SELECT file_id, line_no, generate_subscripts(ws, 1)::INT AS word_pos, unnest(ws) AS word
  FROM (SELECT file_id, line_no,
               list_filter(regexp_split_to_array(lower(regexp_replace(line, '[^A-Za-z \t\x0B\f\r\n]', '', 'g')),
                                                 '[ \t\x0B\f\r\n]+'), lambda x: x <> '') AS ws
        FROM lines)
),
stops AS (SELECT DISTINCT word FROM stop_words WHERE list_name = 'english'),
kept AS (SELECT * FROM words WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stops))
"""

EXPLODE_WORDS = f"WITH {FILE_LINES} SELECT file_id, line_no, word_pos, word FROM words"
DROP_SHORT_WORDS = f"WITH {FILE_LINES} SELECT file_id, line_no, word_pos, word FROM words WHERE length(word) > 1"
DROP_STOPWORDS = f"WITH {FILE_LINES} SELECT file_id, line_no, word_pos, word FROM kept"
WORD_COUNT = f"WITH {FILE_LINES} SELECT word, count(*) AS frequency FROM words GROUP BY word"
SCAN_DOCUMENT_WORDS = f"WITH {FILE_LINES} SELECT word, count(*) AS frequency FROM kept GROUP BY word"
TOP_WORDS = f"""WITH {FILE_LINES},
counts AS (SELECT word, count(*) AS frequency FROM words GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY frequency DESC, word)::INT AS rank, word, frequency FROM counts)
SELECT rank, word, frequency FROM ranked WHERE rank <= 80"""
TEXT_FUNNEL = f"""WITH {FILE_LINES}
SELECT 1 AS step, 'lines' AS statistic, (SELECT count(*) FROM lines) AS value
UNION ALL SELECT 2, 'words', (SELECT count(*) FROM words)
UNION ALL SELECT 3, 'words_before_short_filter', (SELECT count(*) FROM words)
UNION ALL SELECT 4, 'words_after_short_filter', (SELECT count(*) FROM words WHERE length(word) > 1)
UNION ALL SELECT 5, 'words_after_stopwords', (SELECT count(*) FROM kept)
UNION ALL SELECT 6, 'words_before_counting', (SELECT count(*) FROM kept)
UNION ALL SELECT 7, 'distinct_words', (SELECT count(DISTINCT word) FROM kept)"""
WORDS_PER_LINE = f"""WITH {FILE_LINES}
SELECT file_id, line_no, len(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'))::INT AS n_words FROM lines"""

# ------------------------------------------------------------------ posts
POSTS = r"""
msgs AS (SELECT topic, partition_no, msg_offset, any_value(payload) AS payload
         FROM post_feed GROUP BY topic, partition_no, msg_offset),
typed AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload, '$.text') END AS text_type FROM msgs),
texts AS (SELECT topic, partition_no, msg_offset, payload ->> '$.text' AS text, payload
          FROM typed WHERE text_type = 'VARCHAR'),
stops AS (SELECT DISTINCT word FROM stop_words WHERE list_name = 'english'),
post_words AS (
  SELECT unnest(list_filter(regexp_split_to_array(lower(regexp_replace(text, '[^A-Za-z \t\x0B\f\r\n]', '', 'g')),
                                                  '[ \t\x0B\f\r\n]+'), lambda x: x <> '')) AS word
  FROM texts)
"""
EXTRACT_POST_TEXT = f"WITH {POSTS} SELECT topic, partition_no, msg_offset, text FROM texts"
POST_REJECTS = f"""WITH {POSTS}
SELECT topic, partition_no, msg_offset,
       CASE WHEN payload IS NULL OR regexp_matches(payload, '^[ \t\n\x0B\f\r]*$') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'malformed'
            ELSE 'no_text' END AS reason,
       payload
FROM typed WHERE text_type IS DISTINCT FROM 'VARCHAR'"""
POST_WORD_COUNT = f"""WITH {POSTS}
SELECT word, count(*) AS frequency FROM post_words
WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stops) GROUP BY word"""
STREAM_SOURCE = "SELECT msg_offset, partition_no, topic, received_at, payload FROM post_feed"
STREAM_PUBLISH = f"WITH {POSTS} SELECT topic, partition_no, msg_offset, payload FROM msgs"
TRACK = r"""
rules AS (
  SELECT rule_id, topic AS rule_topic,
         list_filter(list_transform(string_split(lower(track), ','),
                                    lambda p: list_filter(regexp_split_to_array(p, '[\s\p{Z}]+'), lambda w: w <> '')),
                     lambda p: len(p) > 0) AS phrases
  FROM track_rules),
post_tokens AS (
  SELECT topic, partition_no, msg_offset, payload,
         regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]+') AS tokens
  FROM texts),
matches AS (
  SELECT p.topic, p.partition_no, p.msg_offset, p.payload, r.rule_id, r.rule_topic
  FROM post_tokens p, rules r
  WHERE len(list_filter(r.phrases, lambda ph: len(list_filter(ph, lambda w: NOT list_contains(p.tokens, w))) = 0)) > 0)
"""
STREAM_TRACK_FILTER = f"WITH {POSTS}, {TRACK} SELECT topic, partition_no, msg_offset, rule_id, rule_topic FROM matches"
PUBLISH_TRACKED_POSTS = f"""WITH {POSTS}, {TRACK}
SELECT DISTINCT rule_topic AS out_topic, topic, partition_no, msg_offset, payload FROM matches"""

# ------------------------------------------------------------------ corpus, vocabulary, samples
CORPUS = r"""
corpus AS (
  SELECT review_id, regexp_extract(path, '^reviews/([^/]+)/[^/]*\.txt$', 1) AS category, coalesce(body, '') AS body, path
  FROM review_files WHERE regexp_matches(path, '^reviews/([^/]+)/[^/]*\.txt$')),
term_counts AS (
  SELECT term, count(*) AS frequency
  FROM (SELECT unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}')) AS term FROM corpus)
  GROUP BY term),
vocab AS (
  SELECT (row_number() OVER (ORDER BY term) - 1)::INT AS idx, term, frequency
  FROM (SELECT term, frequency FROM term_counts ORDER BY frequency DESC, term LIMIT 3000)),
encoded AS (
  SELECT category, (dense_rank() OVER (ORDER BY category) - 1)::INT AS label FROM (SELECT DISTINCT category FROM corpus)),
review_terms AS (
  SELECT DISTINCT review_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}')) AS term FROM corpus),
review_features AS (
  SELECT review_id, list(idx ORDER BY idx) AS features FROM review_terms JOIN vocab USING (term) GROUP BY review_id),
samples AS (
  SELECT c.review_id, e.label, coalesce(f.features, []::INT[]) AS features,
         md5('42:' || CAST(c.review_id AS VARCHAR)) AS order_key
  FROM corpus c JOIN encoded e USING (category) LEFT JOIN review_features f USING (review_id)),
folds AS (
  SELECT review_id, label, ntile(5) OVER (PARTITION BY label ORDER BY order_key, review_id)::INT AS fold FROM samples),
sf AS (SELECT s.review_id, s.label, s.features, f.fold FROM samples s JOIN folds f USING (review_id))
"""
SCAN_LABELED_CORPUS = f"WITH {CORPUS} SELECT review_id, category, body FROM corpus"
TOKENIZE_CORPUS = f"""WITH {CORPUS}
SELECT review_id, regexp_extract_all(lower(body), '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+') AS tokens
FROM corpus"""
VOCABULARY_TOP = f"WITH {CORPUS} SELECT idx, term, frequency FROM vocab"
ENCODE_LABELS = f"WITH {CORPUS} SELECT category, label FROM encoded"
CLASS_DISTRIBUTION = f"""WITH {CORPUS}
SELECT category, label, count(*) AS n_reviews FROM corpus JOIN encoded USING (category) GROUP BY category, label"""
BUILD_SAMPLES = f"WITH {CORPUS} SELECT review_id, label, features, order_key FROM samples"
STRATIFIED_FOLDS = f"WITH {CORPUS} SELECT review_id, label, fold FROM folds"
HOLDOUT_SPLIT = f"""WITH {CORPUS}
SELECT review_id, label, CASE WHEN fold = 1 THEN 'test' ELSE 'train' END AS split FROM folds"""
VOCABULARY_FIRST_SEEN = f"""WITH {CORPUS},
stops AS (SELECT DISTINCT word FROM stop_words WHERE list_name = 'english'),
toks AS (
  SELECT path, review_id, generate_subscripts(t, 1) AS pos, unnest(t) AS term
  FROM (SELECT path, review_id,
               regexp_extract_all(lower(body), '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+') AS t
        FROM corpus)),
firsts_exact AS (
  SELECT t.term, min((t.path, t.review_id, t.pos)) AS first
  FROM toks t WHERE t.term NOT IN (SELECT word FROM stops) GROUP BY t.term)
SELECT (row_number() OVER (ORDER BY first) - 1)::INT AS idx, term
FROM (SELECT term, first FROM firsts_exact ORDER BY first LIMIT 3000)"""

# Scoring tokens of text requests and their vocabulary features.
REQUESTS = r"""
text_requests AS (SELECT * FROM score_requests WHERE request_kind = 'text'),
request_tokens AS (
  SELECT request_id,
         regexp_extract_all(lower(regexp_replace(argument, '[!-/:-@\[-`{-~]', '', 'g')), '[^\s\p{Z}\x0b\x1c-\x1f\x85]+') AS tokens
  FROM text_requests),
request_terms AS (SELECT DISTINCT request_id, unnest(tokens) AS term FROM request_tokens),
request_features AS (
  SELECT r.request_id, coalesce(list(v.idx ORDER BY v.idx) FILTER (WHERE v.idx IS NOT NULL), []::INT[]) AS features
  FROM text_requests r LEFT JOIN request_terms t USING (request_id) LEFT JOIN vocab v USING (term)
  GROUP BY r.request_id)
"""
TOKENIZE_SCORING = f"WITH {REQUESTS} SELECT request_id, tokens FROM request_tokens"
ENCODE_PRESENCE = f"WITH {CORPUS}, {REQUESTS} SELECT request_id, features FROM request_features"
ACTIVE_FEATURES = f"""WITH {CORPUS}, {REQUESTS}
SELECT request_id, idx, term FROM (SELECT request_id, unnest(features) AS idx FROM request_features) JOIN vocab USING (idx)"""

# ------------------------------------------------------------------ Naive Bayes on folds 2 to 5
NB = r"""
train AS (SELECT * FROM sf WHERE fold <> 1),
n_c AS (SELECT label, count(*)::DOUBLE AS n FROM train GROUP BY label),
n_all AS (SELECT sum(n) AS n FROM n_c),
v_size AS (SELECT count(*)::DOUBLE AS v FROM vocab),
ncj AS (SELECT label, idx, count(*)::DOUBLE AS cnt FROM (SELECT label, unnest(features) AS idx FROM train) GROUP BY label, idx),
tot AS (SELECT label, sum(cnt) AS total FROM ncj GROUP BY label),
mnb AS (
  SELECT n_c.label, vocab.idx, vocab.term, ln(n_c.n / n_all.n) AS log_prior,
         ln((coalesce(ncj.cnt, 0) + 1) / (coalesce(tot.total, 0) + v_size.v)) AS log_theta
  FROM n_c CROSS JOIN vocab CROSS JOIN n_all CROSS JOIN v_size
  LEFT JOIN ncj ON ncj.label = n_c.label AND ncj.idx = vocab.idx
  LEFT JOIN tot ON tot.label = n_c.label),
bnb AS (
  SELECT n_c.label, vocab.idx, vocab.term, ln(n_c.n / n_all.n) AS log_prior,
         ln((coalesce(ncj.cnt, 0) + 1) / (n_c.n + 2)) AS log_p,
         ln(1 - (coalesce(ncj.cnt, 0) + 1) / (n_c.n + 2)) AS log_not_p
  FROM n_c CROSS JOIN vocab CROSS JOIN n_all
  LEFT JOIN ncj ON ncj.label = n_c.label AND ncj.idx = vocab.idx),
mnb_classes AS (SELECT DISTINCT label, log_prior FROM mnb),
bnb_classes AS (SELECT label, any_value(log_prior) AS log_prior, sum(log_not_p) AS all_absent FROM bnb GROUP BY label)
"""


def _scored(rows: str, key: str) -> str:
    """CTEs ``mnb_pred`` and ``bnb_pred`` (key, prediction) for a relation with ``features``."""
    return f"""
items AS (SELECT {key}, unnest(features) AS idx FROM {rows}),
mnb_sums AS (SELECT i.{key}, m.label, sum(m.log_theta) AS s FROM items i JOIN mnb m USING (idx) GROUP BY 1, 2),
mnb_scores AS (
  SELECT r.{key}, c.label, c.log_prior + coalesce(s.s, 0) AS score
  FROM {rows} r CROSS JOIN mnb_classes c LEFT JOIN mnb_sums s ON s.{key} = r.{key} AND s.label = c.label),
mnb_pred AS (SELECT {key}, first(label ORDER BY score DESC, label) AS prediction FROM mnb_scores GROUP BY {key}),
bnb_sums AS (SELECT i.{key}, b.label, sum(b.log_p - b.log_not_p) AS s FROM items i JOIN bnb b USING (idx) GROUP BY 1, 2),
bnb_scores AS (
  SELECT r.{key}, c.label, c.log_prior + c.all_absent + coalesce(s.s, 0) AS score
  FROM {rows} r CROSS JOIN bnb_classes c LEFT JOIN bnb_sums s ON s.{key} = r.{key} AND s.label = c.label),
bnb_pred AS (SELECT {key}, first(label ORDER BY score DESC, label) AS prediction FROM bnb_scores GROUP BY {key})
"""


TEST_SCORED = f"""{CORPUS}, {NB}, test AS (SELECT * FROM sf WHERE fold = 1), {_scored('test', 'review_id')},
mnb_test AS (SELECT t.review_id, t.label, p.prediction FROM test t JOIN mnb_pred p USING (review_id)),
labs AS (SELECT 0 AS l UNION SELECT 1 UNION SELECT label FROM mnb_test UNION SELECT prediction FROM mnb_test),
cells AS (
  SELECT a.l::INT AS label, b.l::INT AS prediction, count(t.review_id) AS n
  FROM labs a CROSS JOIN labs b LEFT JOIN mnb_test t ON t.label = a.l AND t.prediction = b.l
  GROUP BY a.l, b.l)
"""
TRAIN_MULTINOMIAL_NB = f"WITH {CORPUS}, {NB} SELECT label, idx, term, log_prior, log_theta FROM mnb"
TRAIN_BERNOULLI_NB = f"WITH {CORPUS}, {NB} SELECT label, idx, term, log_prior, log_p, log_not_p FROM bnb"
CONFUSION_MATRIX = f"WITH {TEST_SCORED} SELECT label, prediction, n FROM cells"
CONFUSION_NORMALIZED = f"""WITH {TEST_SCORED}
SELECT label, prediction, n, n::DOUBLE / nullif(sum(n) OVER (PARTITION BY label), 0) AS ratio FROM cells"""

REPORT = r"""
per_class AS (
  SELECT c.cls, c.support, c.tp,
         coalesce(c.tp::DOUBLE / nullif(c.predicted, 0), 0) AS precision,
         coalesce(c.tp::DOUBLE / nullif(c.support, 0), 0) AS recall
  FROM (SELECT l.l AS cls,
               (SELECT sum(n) FROM cells WHERE label = l.l) AS support,
               (SELECT sum(n) FROM cells WHERE prediction = l.l) AS predicted,
               (SELECT sum(n) FROM cells WHERE label = l.l AND prediction = l.l) AS tp
        FROM (SELECT DISTINCT label AS l FROM cells) l) c),
per_class_f AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM per_class),
report AS (
  SELECT cls::VARCHAR AS class_label, precision, recall, f1, support::BIGINT AS support FROM per_class_f
  UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp)::DOUBLE / sum(support), sum(support)::BIGINT FROM per_class_f
  UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class_f
  UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                   sum(f1 * support) / sum(support), sum(support)::BIGINT FROM per_class_f)
"""
CLASSIFICATION_REPORT = f"WITH {TEST_SCORED}, {REPORT} SELECT * FROM report"

ROC = r"""
roc AS (
  SELECT CASE WHEN neg > 0 AND pos > 0 THEN fp / neg END AS fpr,
         CASE WHEN neg > 0 AND pos > 0 THEN tp / pos END AS tpr
  FROM (SELECT sum(n) FILTER (WHERE label <> 1)::DOUBLE AS neg,
               sum(n) FILTER (WHERE label <> 1 AND prediction = 1)::DOUBLE AS fp,
               sum(n) FILTER (WHERE label = 1)::DOUBLE AS pos,
               sum(n) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp FROM cells))
"""
ROC_AUC = f"""WITH {TEST_SCORED}, {ROC}
SELECT m.model, fpr, tpr, (1 + tpr - fpr) / 2 AS auc
FROM roc CROSS JOIN (SELECT unnest(['mnb', 'mnb_soft', 'ensemble']) AS model) m
UNION ALL
SELECT 'bnb', b.fpr, b.tpr, (1 + b.tpr - b.fpr) / 2
FROM (SELECT CASE WHEN neg > 0 AND pos > 0 THEN fp / neg END AS fpr,
             CASE WHEN neg > 0 AND pos > 0 THEN tp / pos END AS tpr
      FROM (SELECT count(*) FILTER (WHERE t.label <> 1)::DOUBLE AS neg,
                   count(*) FILTER (WHERE t.label <> 1 AND p.prediction = 1)::DOUBLE AS fp,
                   count(*) FILTER (WHERE t.label = 1)::DOUBLE AS pos,
                   count(*) FILTER (WHERE t.label = 1 AND p.prediction = 1)::DOUBLE AS tp
            FROM test t JOIN bnb_pred p USING (review_id))) b"""
MAJORITY_VOTE = f"""WITH {TEST_SCORED}
SELECT t.review_id, (2 * m.prediction + b.prediction)::INT AS votes_for_1, 3 AS n_members,
       CASE WHEN 2 * (2 * m.prediction + b.prediction) > 3 THEN 1 ELSE 0 END AS prediction
FROM test t JOIN mnb_pred m USING (review_id) JOIN bnb_pred b USING (review_id)"""
MODEL_STORE = f"WITH {TEST_SCORED} SELECT review_id, prediction::INT AS prediction FROM mnb_test"

# Request texts and posts scored by the closed-form trio: two multinomial votes always win.
REQUEST_SCORED = f"""{CORPUS}, {NB}, {REQUESTS}, {_scored('request_features', 'request_id')}"""
SENTIMENT_SHARE = f"""WITH {REQUEST_SCORED},
per AS (SELECT r.batch_id, p.prediction::INT AS prediction, count(*) AS n_requests
        FROM text_requests r JOIN mnb_pred p USING (request_id) GROUP BY 1, 2)
SELECT batch_id, prediction, n_requests, n_requests::DOUBLE / sum(n_requests) OVER (PARTITION BY batch_id) AS share,
       round_even(200 * n_requests::DOUBLE / sum(n_requests) OVER (PARTITION BY batch_id), 0)::INT AS cells
FROM per"""
POST_SCORED = r"""
post_tokens AS (
  SELECT topic, partition_no, msg_offset, text,
         regexp_extract_all(lower(regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g')), '[^\s\p{Z}\x0b\x1c-\x1f\x85]+') AS tokens
  FROM texts),
post_terms AS (SELECT DISTINCT topic, partition_no, msg_offset, unnest(tokens) AS term FROM post_tokens),
post_features AS (
  SELECT p.topic || '/' || p.partition_no || '/' || p.msg_offset AS mid, any_value(p.topic) AS topic,
         any_value(p.partition_no) AS partition_no, any_value(p.msg_offset) AS msg_offset, any_value(p.text) AS text,
         coalesce(list(v.idx ORDER BY v.idx) FILTER (WHERE v.idx IS NOT NULL), []::INT[]) AS features
  FROM post_tokens p LEFT JOIN post_terms t USING (topic, partition_no, msg_offset) LEFT JOIN vocab v USING (term)
  GROUP BY 1)
"""
POSTS_NB = f"""{POSTS}, {CORPUS}, {NB}, {POST_SCORED}, {_scored('post_features', 'mid')}"""
STREAM_CLASSIFY = f"""WITH {POSTS_NB}
SELECT f.topic, f.partition_no, f.msg_offset, f.text, p.prediction::INT AS prediction
FROM post_features f JOIN mnb_pred p USING (mid)"""
TOPIC_SENTIMENT_SHARE = f"""WITH {POSTS_NB},
per AS (SELECT f.topic, p.prediction::INT AS prediction, count(*) AS n_posts
        FROM post_features f JOIN mnb_pred p USING (mid) GROUP BY 1, 2)
SELECT topic, prediction, n_posts, n_posts::DOUBLE / sum(n_posts) OVER (PARTITION BY topic) AS share FROM per"""

# ------------------------------------------------------------------ shared documents
DOCUMENT_QUALITY_CONFUSION = r"""
WITH docs AS (
  SELECT d.doc_id, coalesce(d.text, '') AS text, l.quality::INT AS label
  FROM documents d JOIN labels l USING (doc_id) WHERE l.quality IS NOT NULL),
vocab AS (
  SELECT (row_number() OVER (ORDER BY term) - 1)::INT AS idx, term
  FROM (SELECT term, count(*) AS f
        FROM (SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM docs)
        GROUP BY term ORDER BY f DESC, term LIMIT 3000)),
doc_terms AS (SELECT DISTINCT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM docs),
feats AS (SELECT doc_id, idx FROM doc_terms JOIN vocab USING (term)),
folded AS (
  SELECT doc_id, label,
         ntile(5) OVER (PARTITION BY label ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)), doc_id) AS fold
  FROM docs),
n_c AS (SELECT label, count(*)::DOUBLE AS n FROM folded WHERE fold <> 1 GROUP BY label),
n_all AS (SELECT sum(n) AS n FROM n_c),
ncj AS (SELECT f.label, x.idx, count(*)::DOUBLE AS cnt FROM folded f JOIN feats x USING (doc_id)
        WHERE f.fold <> 1 GROUP BY 1, 2),
tot AS (SELECT label, sum(cnt) AS total FROM ncj GROUP BY label),
theta AS (
  SELECT n_c.label, vocab.idx, ln(n_c.n / n_all.n) AS log_prior,
         ln((coalesce(ncj.cnt, 0) + 1) / (coalesce(tot.total, 0) + (SELECT count(*) FROM vocab))) AS lt
  FROM n_c CROSS JOIN vocab CROSS JOIN n_all
  LEFT JOIN ncj ON ncj.label = n_c.label AND ncj.idx = vocab.idx LEFT JOIN tot ON tot.label = n_c.label),
test AS (SELECT * FROM folded WHERE fold = 1),
scores AS (
  SELECT t.doc_id, t.label AS truth, c.label,
         c.log_prior + coalesce((SELECT sum(th.lt) FROM feats x JOIN theta th ON th.idx = x.idx AND th.label = c.label
                                 WHERE x.doc_id = t.doc_id), 0) AS score
  FROM test t CROSS JOIN (SELECT DISTINCT label, log_prior FROM theta) c),
pred AS (SELECT doc_id, any_value(truth) AS label, first(label ORDER BY score DESC, label) AS prediction
         FROM scores GROUP BY doc_id),
labs AS (SELECT 0 AS l UNION SELECT 1 UNION SELECT label FROM pred UNION SELECT prediction FROM pred)
SELECT a.l::INT AS label, b.l::INT AS prediction, count(p.doc_id) AS n
FROM labs a CROSS JOIN labs b LEFT JOIN pred p ON p.label = a.l AND p.prediction = b.l GROUP BY a.l, b.l
"""

ENSEMBLE_SPEC_CHECK = r"""
WITH agg AS (
  SELECT spec_name, count(member_name)::INT AS n_members, count(DISTINCT member_name) AS n_names,
         bool_or(member_name IS NOT NULL AND coalesce(estimator NOT IN
             ('multinomial_nb', 'bernoulli_nb', 'logistic_regression', 'sgd_hinge', 'linear_svc'), true)) AS bad
  FROM ensemble_members GROUP BY spec_name),
r AS (
  SELECT spec_name, n_members,
         CASE WHEN n_members = 0 THEN 'no_members' WHEN bad THEN 'unsupported_estimator'
              WHEN n_names < n_members THEN 'duplicate_member' WHEN n_members % 2 = 0 THEN 'even_members' END AS reason
  FROM agg)
SELECT spec_name, n_members, reason IS NULL AS valid, reason FROM r
"""

REFERENCE_SQL = {
    "explode_words": EXPLODE_WORDS,
    "drop_short_words": DROP_SHORT_WORDS,
    "drop_stopwords": DROP_STOPWORDS,
    "word_count": WORD_COUNT,
    "scan_document_words": SCAN_DOCUMENT_WORDS,
    "top_words": TOP_WORDS,
    "text_funnel": TEXT_FUNNEL,
    "words_per_line": WORDS_PER_LINE,
    "extract_post_text": EXTRACT_POST_TEXT,
    "post_rejects": POST_REJECTS,
    "post_word_count": POST_WORD_COUNT,
    "stream_word_count": POST_WORD_COUNT,
    "stream_source": STREAM_SOURCE,
    "stream_publish": STREAM_PUBLISH,
    "stream_track_filter": STREAM_TRACK_FILTER,
    "publish_tracked_posts": PUBLISH_TRACKED_POSTS,
    "scan_labeled_corpus": SCAN_LABELED_CORPUS,
    "tokenize_corpus": TOKENIZE_CORPUS,
    "tokenize_scoring": TOKENIZE_SCORING,
    "vocabulary_top": VOCABULARY_TOP,
    "vocabulary_store": VOCABULARY_TOP,
    "vocabulary_first_seen": VOCABULARY_FIRST_SEEN,
    "encode_labels": ENCODE_LABELS,
    "class_distribution": CLASS_DISTRIBUTION,
    "build_samples": BUILD_SAMPLES,
    "stratified_folds": STRATIFIED_FOLDS,
    "holdout_split": HOLDOUT_SPLIT,
    "encode_presence": ENCODE_PRESENCE,
    "active_features": ACTIVE_FEATURES,
    "train_multinomial_nb": TRAIN_MULTINOMIAL_NB,
    "train_bernoulli_nb": TRAIN_BERNOULLI_NB,
    "confusion_matrix": CONFUSION_MATRIX,
    "confusion_normalized": CONFUSION_NORMALIZED,
    "classification_report": CLASSIFICATION_REPORT,
    "roc_auc": ROC_AUC,
    "majority_vote": MAJORITY_VOTE,
    "model_store": MODEL_STORE,
    "sentiment_share": SENTIMENT_SHARE,
    "stream_classify": STREAM_CLASSIFY,
    "stream_sink": STREAM_CLASSIFY,
    "topic_sentiment_share": TOPIC_SENTIMENT_SHARE,
    "stream_sentiment_share": TOPIC_SENTIMENT_SHARE,
    "document_quality_confusion": DOCUMENT_QUALITY_CONFUSION,
    "ensemble_spec_check": ENSEMBLE_SPEC_CHECK,
}
