"""DuckDB SQL equivalents of the queries in `tercet.plans.tokens`."""

from tercet.functions.entity_tags import (
    INDICATION_STOP_WORDS,
    KNOWN_DRUGS,
    NON_YEAR_TOKENS,
    RARE_TYPES,
)

SENTENCE_WINDOW = "(PARTITION BY sentence_id ORDER BY token_id)"


def build_label_cleanup_sql(source_sql: str) -> str:
    """Build a subquery that applies the three label cleanup rules to ``old_tag`` in order."""
    rare_tags = tuple(f"I-{entity_type}" for entity_type in RARE_TYPES)
    return f"""(
SELECT *, if(old_tag IN {rare_tags}, 'O', old_tag) AS common,
       if(word IN {KNOWN_DRUGS}, 'I-SuspectedProductName', common) AS forced,
       if(forced = 'I-ReportedIndication' AND word IN {INDICATION_STOP_WORDS}, 'O', forced) AS tag
FROM ({source_sql}))"""


WORDS = """
SELECT token_id, sentence_id, word, pos_tag, coalesce(tag, 'O') AS tag
FROM token_corpus WHERE word IS NOT NULL
"""

CLEANED_LABELS = f"""
SELECT token_id, word, old_tag, tag
FROM {build_label_cleanup_sql(f"SELECT token_id, word, tag AS old_tag FROM ({WORDS})")}
"""

FIRST_TOKENS = "SELECT token_id, sentence_id, word, tag FROM token_corpus ORDER BY token_id LIMIT 5"

DRUG_TAG_COUNTS = f"""
SELECT tag, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, tag))::INTEGER AS place
FROM ({WORDS}) WHERE word IN {KNOWN_DRUGS} GROUP BY tag
"""

WORD_LISTS = f"""
SELECT *, (row_number() OVER (PARTITION BY tag ORDER BY n DESC, word))::INTEGER AS place
FROM (SELECT tag, lower(word) AS word, count(*) AS n FROM ({WORDS}) WHERE tag <> 'O' GROUP BY ALL)
"""

SUSPECT_YEARS = f"""
SELECT token_id, sentence_id, word, lag(word) OVER {SENTENCE_WINDOW} AS word_before,
       lead(word) OVER {SENTENCE_WINDOW} AS word_after
FROM ({WORDS}) QUALIFY tag = 'I-YearOfPublication' AND word IN {NON_YEAR_TOKENS}
"""

GAZETTEER_CANDIDATES = f"""
WITH words AS ({WORDS}), totals AS (
    SELECT word, count(*) AS n_tokens, count(*) FILTER (tag = 'O') AS n_untagged
    FROM words GROUP BY ALL
)
SELECT word, tag, n_tokens, count(*) AS n_tagged, n_untagged
FROM words JOIN totals USING (word) WHERE tag <> 'O'
GROUP BY ALL HAVING 2 * count(*) > n_tokens AND count(*) < n_tokens
"""

TAG_INVENTORY = f"""
SELECT tag, (row_number() OVER (ORDER BY count(*) DESC, tag) - 1)::INTEGER AS tag_index,
       count(*) AS n_tokens, count(DISTINCT sentence_id) AS n_sentences,
       count(*) / sum(count(*)) OVER () AS share
FROM ({WORDS}) GROUP BY tag
"""

SENTENCE_LISTS = f"""
SELECT sentence_id, count(*)::INTEGER AS n_tokens, list(word ORDER BY token_id) AS words,
       list(pos_tag ORDER BY token_id) AS pos_tags, list(tag ORDER BY token_id) AS tags
FROM ({WORDS}) GROUP BY ALL
"""

ENTITY_SPANS = f"""
WITH runs AS (
    SELECT *, row_number() OVER {SENTENCE_WINDOW}
              - row_number() OVER (PARTITION BY sentence_id, tag ORDER BY token_id) AS run
    FROM ({WORDS})
)
SELECT min(token_id) AS first_token_id, max(token_id) AS last_token_id, sentence_id, tag,
       count(*)::INTEGER AS n_tokens, string_agg(word, ' ' ORDER BY token_id) AS phrase
FROM runs WHERE tag <> 'O' GROUP BY sentence_id, tag, run
"""

# The only non-decimal digits this query recognises are superscripts and subscripts.
TOKEN_FEATURES = rf"""
WITH cased AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(word, '[^\p{{Lu}}\p{{Ll}}]', '.', 'g'),
                             '\p{{Lu}}', 'A', 'g'), '\p{{Ll}}', 'a', 'g') AS shape
    FROM ({WORDS})
), traits AS (
    SELECT token_id, sentence_id, word, 'word.lower=' || lower(word) AS lowered,
           'word.isupper=' || if(shape LIKE '%A%' AND shape NOT LIKE '%a%', 'True', 'False') AS up,
           'word.istitle=' || if(shape LIKE '%A%' AND NOT regexp_matches(shape, '[Aa]A|(^|\.)a'),
                                 'True', 'False') AS title,
           'word.isdigit=' || if(regexp_full_match(word, '[\p{{Nd}}¹²³⁰⁴-⁹₀-₉]+'),
                                 'True', 'False') AS digit,
           'postag=' || coalesce(pos_tag, '') AS pos, [lowered, title, up, digit, pos] AS shown
    FROM cased
), placed AS (
    SELECT *, lag(shown) OVER {SENTENCE_WINDOW} AS earlier, lead(shown) OVER {SENTENCE_WINDOW} AS later
    FROM traits
)
SELECT token_id,
       ['bias', lowered, 'word[-3:]=' || right(word, 3), 'word[-2:]=' || right(word, 2),
        up, title, digit, pos]
       || coalesce(list_transform(earlier, lambda x: '-1:' || x), ['BOS'])
       || coalesce(list_transform(later, lambda x: '+1:' || x), ['EOS']) AS features
FROM placed
"""

FEATURE_TAG_COUNTS = f"""
SELECT feature, tag, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY feature))::BIGINT AS n_feature
FROM (SELECT unnest(features) AS feature, tag
      FROM ({TOKEN_FEATURES}) JOIN ({WORDS}) USING (token_id))
GROUP BY feature, tag
"""

TAG_TRANSITIONS = f"""
WITH words AS ({WORDS}), seen AS (
    SELECT from_tag, to_tag, count(*) AS n
    FROM (SELECT lag(tag) OVER {SENTENCE_WINDOW} AS from_tag, tag AS to_tag FROM words) GROUP BY ALL
), grid AS (
    SELECT from_tag, unnest(tags) AS to_tag
    FROM (SELECT tag AS from_tag, list(tag) OVER () AS tags FROM words GROUP BY tag)
), filled AS (
    SELECT from_tag, to_tag, coalesce(n, 0) AS n FROM grid LEFT JOIN seen USING (from_tag, to_tag)
)
SELECT *, ln((n + 1) / (sum(n) OVER w + count(*) OVER w)) AS log_prob
FROM filled WINDOW w AS (PARTITION BY from_tag)
"""

BASELINE_PREDICTIONS = f"""
WITH words AS (
    SELECT token_id, sentence_id, lower(word) AS word, tag,
           ((sentence_id % 5 + 5) % 5)::INTEGER AS fold
    FROM ({WORDS})
), votes AS (
    SELECT word, fold, tag, count(*) AS n
    FROM (SELECT word, tag, (fold + unnest([1, 2, 3, 4])) % 5 AS fold FROM words) GROUP BY ALL
), usual AS (
    SELECT word, fold, first(tag ORDER BY n DESC, tag) AS usual_tag FROM votes GROUP BY ALL
)
SELECT words.*, coalesce(usual_tag, 'O') AS predicted, usual_tag IS NOT NULL AS known
FROM words LEFT JOIN usual USING (word, fold)
"""

BASELINE_TAGS = (
    f"SELECT token_id, fold, tag, predicted, known FROM ({BASELINE_PREDICTIONS})"
)

BASELINE_CONFUSION = f"""
WITH judged AS ({BASELINE_PREDICTIONS}),
classes AS (SELECT tag FROM judged UNION SELECT predicted FROM judged),
grid AS (
    SELECT tag, unnest(tags) AS predicted FROM (SELECT tag, list(tag) OVER () AS tags FROM classes)
)
SELECT tag, predicted, count(token_id) AS n
FROM grid LEFT JOIN judged USING (tag, predicted) GROUP BY ALL
"""

BASELINE_REPORT = f"""
WITH margins AS (
    SELECT *, sum(n) OVER (PARTITION BY tag) AS support,
           sum(n) OVER (PARTITION BY predicted) AS made
    FROM ({BASELINE_CONFUSION}) QUALIFY tag = predicted
), tags AS (
    SELECT tag, n, support, if(made = 0, 0, n / made) AS p, if(support = 0, 0, n / support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM margins
)
SELECT 'tag' AS kind, tag AS label, p AS precision, r AS recall, f AS f1, support::BIGINT AS support
FROM tags
UNION ALL SELECT 'average', 'micro', sum(n) / sum(support), sum(n) / sum(support),
                 sum(n) / sum(support), sum(support)::BIGINT FROM tags
UNION ALL SELECT 'average', 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM tags
UNION ALL SELECT 'average', 'weighted', sum(p * support) / sum(support),
                 sum(r * support) / sum(support), sum(f * support) / sum(support),
                 sum(support)::BIGINT FROM tags
"""

INSPECTED_SENTENCE = f"""
SELECT sentence_id, (row_number() OVER {SENTENCE_WINDOW} - 1)::INTEGER AS token_no, word, predicted
FROM ({BASELINE_PREDICTIONS}) WHERE fold = 0 QUALIFY dense_rank() OVER (ORDER BY sentence_id) = 13
"""

BASELINE_ENTITY_SCORES = f"""
WITH sides AS (
    SELECT sentence_id, token_id, unnest([true, false]) AS annotated,
           unnest([baseline.tag, predicted]) AS tag
    FROM ({BASELINE_TAGS}) baseline JOIN token_corpus USING (token_id)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY annotated, sentence_id ORDER BY token_id)
              - row_number() OVER (PARTITION BY annotated, sentence_id, tag ORDER BY token_id) run
    FROM sides
), entities AS (
    SELECT annotated, tag, min(token_id) AS first_id, max(token_id) AS last_id
    FROM runs WHERE tag <> 'O' GROUP BY annotated, sentence_id, tag, run
), matched AS (
    SELECT tag, bool_or(annotated) AS is_real, bool_or(NOT annotated) AS is_guessed
    FROM entities GROUP BY tag, first_id, last_id
), totals AS (
    SELECT tag, count(*) FILTER (is_real) AS support, count(*) FILTER (is_guessed) AS n_predicted,
           count(*) FILTER (is_real AND is_guessed) AS n_correct
    FROM matched GROUP BY tag
)
SELECT *, n_correct / greatest(n_predicted, 1) AS precision,
       n_correct / greatest(support, 1) AS recall, 2 * n_correct / (support + n_predicted) AS f1
FROM totals
"""
