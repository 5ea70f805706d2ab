"""Plain SQL equivalents of the Naive Bayes spam jobs."""

_CLEAN = r"regexp_replace(lower(original), '[!-/:-@\[-`{-~]', '', 'g')"
_SCORING_WORDS = (
    r"coalesce(regexp_extract_all(text, '[^\pZ\t-\r\x{1c}-\x{1f}\x{85}]+'), [])"
)

MESSAGES = f"""
WITH messages AS (
    SELECT message_id, v1 IS NOT DISTINCT FROM 'spam' AS spam, v2 AS original, {_CLEAN} AS text,
           coalesce(string_split(text, ' '), []) AS training_words, {_SCORING_WORDS} AS scoring_words,
           md5('42:' || message_id) AS digest, (('0x' || digest[:8])::BIGINT % 5)::INT AS fold,
           row_number() OVER (ORDER BY digest, message_id) AS shuffle_rank,
           shuffle_rank <= floor(count(*) OVER () * 0.7::DOUBLE) AS trains
    FROM sms_messages
),
inbox AS (
    SELECT message_id, received_at, body AS original, {_CLEAN} AS text, {_SCORING_WORDS} AS scoring_words
    FROM (SELECT DISTINCT * FROM sms_inbox)
)"""


def training_ctes(training_query: str) -> str:
    """Build the ``counts``, ``model`` and ``priors`` CTEs for each ``model_no`` in ``training_query``."""
    return f"""{MESSAGES},
training AS ({training_query}),
priors AS (
    SELECT model_no, count(*) AS n_train, avg(spam::INT) AS spam_prior, avg((NOT spam)::INT) AS non_spam_prior
    FROM training GROUP BY model_no
),
counts AS (
    SELECT model_no, word, count(*) FILTER (spam) AS spam_count, count(*) FILTER (NOT spam) AS non_spam_count
    FROM (SELECT model_no, spam, unnest(training_words) AS word FROM training) GROUP BY ALL
),
model AS (
    SELECT *, spam_count / sum(spam_count) OVER w AS spam_prob,
           non_spam_count / sum(non_spam_count) OVER w AS non_spam_prob
    FROM counts WINDOW w AS (PARTITION BY model_no) QUALIFY spam_count > 0 AND non_spam_count > 0
)"""


def _scoring_ctes(target_query: str) -> str:
    """Build the ``known`` (in-vocabulary words) and ``scored`` CTEs for the messages in ``target_query``."""
    return f""",
targets AS ({target_query}),
known AS (
    SELECT * FROM (
        SELECT model_no, message_id, unnest(scoring_words) AS word,
               generate_subscripts(scoring_words, 1)::INT AS word_no
        FROM targets
    ) JOIN model USING (model_no, word)
),
evidence AS (
    SELECT message_id, count(*) AS n, sum(ln(spam_prob)) AS for_spam, sum(ln(non_spam_prob)) AS against
    FROM known GROUP BY message_id
),
scored AS (
    SELECT targets.*, coalesce(n, 0) AS n_known, ln(spam_prior) + coalesce(for_spam, 0) AS spam_score,
           ln(non_spam_prior) + coalesce(against, 0) AS non_spam_score,
           spam_score >= non_spam_score AS predicted_spam
    FROM targets JOIN priors USING (model_no) LEFT JOIN evidence USING (message_id)
)"""


_MODEL = training_ctes("SELECT *, 0 AS model_no FROM messages WHERE trains")
_HELD_OUT = _MODEL + _scoring_ctes(
    "SELECT *, 0 AS model_no FROM messages WHERE NOT trains"
)
SCORED_INBOX = _MODEL + _scoring_ctes("SELECT *, 0 AS model_no FROM inbox")
_CONFUSION = """
    count(*) FILTER (spam AND predicted_spam) AS tp, count(*) FILTER (spam) - tp AS fn,
    count(*) FILTER (NOT spam AND predicted_spam) AS fp, count(*) FILTER (NOT spam) - fp AS tn,
    tp / nullif(tp + fn, 0) AS spam_recall, fp / nullif(fp + tn, 0) AS false_positive_rate"""

CLEAN_MESSAGES = f"{MESSAGES} SELECT message_id, spam, text, training_words, scoring_words FROM messages"

TRAIN_TEST_SPLIT = f"""{MESSAGES}
SELECT message_id, shuffle_rank, if(trains, 'train', 'test') AS split_name FROM messages
"""

CLASS_EXAMPLES = f"""{MESSAGES}
SELECT spam, (rank() OVER (PARTITION BY spam ORDER BY shuffle_rank))::INT AS example_rank, message_id, text
FROM messages QUALIFY example_rank <= 5
"""

CLASS_WORD_COUNTS = f"""{_MODEL}
SELECT word, spam_count, non_spam_count, spam_count > 0 AND non_spam_count > 0 AS in_both FROM counts
"""

FIT_WORD_MODEL = f"""{_MODEL}
SELECT word, spam_prob, non_spam_prob, spam_prior FROM model JOIN priors USING (model_no)
"""

MOST_TELLING_WORDS = f"""{_MODEL},
frequent AS (
    SELECT word, spam_count + non_spam_count AS n_occurrences, spam_prob / non_spam_prob AS ratio,
           if(ratio > 1, 'spam', 'non_spam') AS leaning, spam_count / non_spam_count AS odds
    FROM model WHERE word <> '' AND n_occurrences >= 5 AND ratio <> 1
)
SELECT leaning, (row_number() OVER w)::INT AS word_rank, word, n_occurrences, ratio
FROM frequent WINDOW w AS (PARTITION BY leaning ORDER BY if(ratio > 1, -odds, odds), n_occurrences DESC, word)
QUALIFY word_rank <= 25
"""

CLASSIFY_MESSAGE_CORPUS = f"""{_HELD_OUT}
SELECT message_id, spam, spam_score, non_spam_score, predicted_spam FROM scored
"""

SPAM_HOLDOUT_METRICS = f"""{_HELD_OUT}
SELECT (SELECT n_train FROM priors) AS n_train, (SELECT spam_prior FROM priors) AS spam_prior, {_CONFUSION}
FROM scored
"""

SPAM_THRESHOLD_CURVE = f"""{_HELD_OUT},
tried AS (SELECT spam, spam_score - non_spam_score AS ahead, unnest(range(-10, 11))::INT AS margin FROM scored)
SELECT * EXCLUDE (fn, tn)
FROM (SELECT margin, {_CONFUSION} FROM (SELECT *, ahead >= margin AS predicted_spam FROM tried) GROUP BY margin)
"""

SPAM_CROSS_VALIDATION = f"""
{training_ctes("SELECT *, unnest([other FOR other IN range(5) IF other <> fold]) AS model_no FROM messages")}
{_scoring_ctes("SELECT *, fold AS model_no FROM messages")}
SELECT fold, {_CONFUSION} FROM scored GROUP BY fold
"""

SCORE_INBOX = f"""{SCORED_INBOX}
SELECT message_id, n_known, spam_score, non_spam_score, predicted_spam FROM scored
"""

EXPLAIN_INBOX_WORDS = f"""{SCORED_INBOX}
SELECT message_id, word_no, word, spam_prob, non_spam_prob, spam_prob / non_spam_prob AS ratio, spam_score,
       non_spam_score
FROM known JOIN scored USING (message_id)
"""

VOCABULARY_COVERAGE = f"""{SCORED_INBOX}
SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS received_date, count(*) AS n_messages,
       sum(len(scoring_words))::BIGINT AS n_words, sum(n_known)::BIGINT AS n_known,
       count(*) FILTER (n_known = 0) AS n_prior_only, sum(n_known) / nullif(n_words, 0) AS known_share
FROM scored GROUP BY received_date
"""
