"""DuckDB SQL equivalents of queries in `tercet.plans.reports`."""

from tercet.functions.entity_tags import KNOWN_DRUGS, NON_YEAR_TOKENS
from tercet.plans.tokens_sql import build_label_cleanup_sql

DOC_ID = "split_part(string_split(file_name, '-')[-1], '.', 1)"


def _tokens_sql(reports_table: str) -> str:
    return f"""
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY s, place) - 1)::INTEGER AS token_no,
       (s - 1)::INTEGER AS sentence_no,
       {DOC_ID} || regexp_replace(token.id, '-t[0-9]+', '', 'g') AS sequence_id,
       token.begin_pos, token.end_pos, token.text AS word, token.white_space
FROM (SELECT file_name, s, unnest(sentence.tokens) AS token,
             generate_subscripts(sentence.tokens, 1) AS place
      FROM (SELECT file_name, unnest(sentences) AS sentence, generate_subscripts(sentences, 1) AS s
            FROM {reports_table}))
"""


def _mentions_sql(reports_table: str) -> str:
    return f"""
SELECT file_name, (generate_subscripts(mentions, 1) - 1)::INTEGER AS mention_no,
       unnest(mentions, recursive := true)
FROM {reports_table}
"""


def _token_mention_join_sql(reports_table: str) -> str:
    """Build SQL that left-joins each non-whitespace token to the mentions covering it."""
    return f"""
SELECT t.*, mention_no, mention_type
FROM ({_tokens_sql(reports_table)}) t LEFT JOIN ({_mentions_sql(reports_table)}) m
  ON t.file_name = m.file_name AND m.begin_pos < t.end_pos AND t.end_pos <= m.end_pos
WHERE word IS NOT NULL AND t.end_pos IS NOT NULL AND white_space IS NOT TRUE
"""


def _labels_sql(reports_table: str) -> str:
    return f"""
SELECT file_name, token_no, sequence_id, end_pos, word,
       coalesce('I-' || arg_max(mention_type, mention_no), 'O') AS old_tag,
       count(mention_type)::INTEGER AS n_mentions
FROM ({_token_mention_join_sql(reports_table)}) GROUP BY ALL
"""


def _bibliography_cutoffs_sql(reports_table: str) -> str:
    return f"""
WITH complete AS (
    FROM ({_tokens_sql(reports_table)})
    WHERE end_pos IS NOT NULL AND sequence_id IS NOT NULL AND word IS NOT NULL
), cuts AS (
    SELECT file_name, arg_min(end_pos, token_no) FILTER (upper(word) = 'REFERENCES') AS heading_end,
           arg_max(end_pos, token_no) AS last_end
    FROM complete GROUP BY ALL
)
SELECT file_name, heading_end IS NOT NULL AS has_marker, coalesce(heading_end, last_end) AS cut_pos,
       count(token_no)::INTEGER AS n_tokens,
       (count(*) FILTER (end_pos < coalesce(heading_end, last_end)))::INTEGER AS n_kept
FROM {reports_table} LEFT JOIN cuts USING (file_name) LEFT JOIN complete USING (file_name) GROUP BY ALL
"""


FLAT_TOKENS = _tokens_sql("case_reports")

BIBLIOGRAPHY_CUTOFFS = _bibliography_cutoffs_sql("case_reports")

FLAT_MENTIONS = f"""
SELECT file_name, mention_no, m.begin_pos, m.end_pos, 'I-' || m.mention_type AS tag,
       count(token_no)::INTEGER AS n_tokens,
       coalesce(string_agg(word, ' ' ORDER BY token_no), '') AS words
FROM ({_mentions_sql("case_reports")}) m
LEFT JOIN ({_token_mention_join_sql("case_reports")}) USING (file_name, mention_no) GROUP BY ALL
"""

SPAN_LABELS = f"""
SELECT file_name, token_no, word, old_tag AS tag, n_mentions FROM ({_labels_sql("case_reports")})
"""

MENTION_OVERLAPS = f"""
SELECT winner, mention_type AS loser, count(DISTINCT (file_name, token_no)) AS n_tokens,
       count(DISTINCT file_name) AS n_reports
FROM (SELECT *, arg_max(mention_type, mention_no) OVER (PARTITION BY file_name, token_no) AS winner
      FROM ({_token_mention_join_sql("case_reports")}) WHERE mention_type IS NOT NULL)
WHERE winner <> mention_type GROUP BY ALL
"""

LEXICON_PARTS_OF_SPEECH = rf"""
WITH lexicon AS (
    SELECT entry, first(pos_tag ORDER BY n DESC, pos_tag) AS usual
    FROM (SELECT lower(word) AS entry, pos_tag, count(*) AS n FROM token_corpus
          WHERE pos_tag IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT file_name, token_no, word, usual IS NOT NULL AS known,
       coalesce(usual, CASE WHEN regexp_full_match(word, '[0-9]+') THEN 'CD'
                            WHEN regexp_matches(word, '^\p{{Lu}}') THEN 'NNP'
                            ELSE 'NN' END) AS pos_tag
FROM ({FLAT_TOKENS}) LEFT JOIN lexicon ON lower(word) = entry
WHERE word IS NOT NULL AND white_space IS NOT TRUE
"""

PARSED_FILES = """
WITH objects AS (
    SELECT file_name,
           CASE WHEN json_valid(json_text) THEN
                CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END END AS object
    FROM report_files
), judged AS (
    SELECT file_name,
           CASE WHEN object IS NULL THEN 'bad_json'
                WHEN json_type(object, '$.sentences') = 'ARRAY'
                     AND json_type(object, '$.mentions') = 'ARRAY' THEN 'ok'
                ELSE 'missing_list' END AS status,
           if(status = 'ok', object, NULL) AS good
    FROM objects
)
SELECT file_name, status,
       list_transform(json_extract(good, '$.sentences[*]'), lambda s: {
           tokens: list_transform(json_extract(s, '$.tokens[*]'), lambda t: {
               begin_pos: (t ->> 'begin')::BIGINT, end_pos: (t ->> 'end')::BIGINT, id: t ->> 'id',
               text: t ->> 'text', white_space: (t ->> 'whiteSpace')::BOOLEAN})}) AS sentences,
       list_transform(json_extract(good, '$.mentions[*]'), lambda m: {
           begin_pos: (m ->> 'begin')::BIGINT, end_pos: (m ->> 'end')::BIGINT,
           mention_type: m ->> 'type'}) AS mentions
FROM judged
"""

INGESTED_FILES = f"""
SELECT file_name, {DOC_ID} AS doc_id, status, len(sentences)::INTEGER AS n_sentences,
       len(flatten(list_transform(sentences, lambda s: s.tokens)))::INTEGER AS n_tokens,
       len(mentions)::INTEGER AS n_mentions
FROM ({PARSED_FILES})
"""

FILTERED_TOKENS = f"""
WITH parsed AS ({PARSED_FILES})
SELECT file_name, token_no, sequence_id, word, tag, common
FROM {build_label_cleanup_sql(_labels_sql("parsed"))} JOIN ({_bibliography_cutoffs_sql("parsed")}) USING (file_name)
WHERE sequence_id IS NOT NULL AND end_pos < cut_pos
"""

TOKEN_TABLE = f"SELECT * EXCLUDE (common) FROM ({FILTERED_TOKENS})"

LABEL_FINDINGS = f"""
WITH tokens AS ({FILTERED_TOKENS}), found(finding, tag, word, file_name, token_no, new_tag) AS (
    SELECT 'drug', common, NULL, NULL, NULL, tag FROM tokens WHERE word IN {KNOWN_DRUGS}
    UNION ALL
    SELECT 'indication', common, lower(word), NULL, NULL, tag
    FROM tokens WHERE common = 'I-ReportedIndication'
    UNION ALL
    SELECT 'year', common, word, file_name, token_no, tag
    FROM tokens WHERE common = 'I-YearOfPublication' AND word IN {NON_YEAR_TOKENS}
)
SELECT * EXCLUDE (new_tag), count(*) AS n, count(*) FILTER (new_tag <> tag) AS n_changed
FROM found GROUP BY ALL
"""

TAG_TOTALS = f"""
SELECT tag, count(*) AS n_tokens, count(DISTINCT (file_name, sequence_id)) AS n_sequences,
       count(DISTINCT file_name) AS n_files
FROM ({TOKEN_TABLE}) GROUP BY ALL
"""

PRODUCT_INDICATION_PAIRS = f"""
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY tag, word) AS n_files
    FROM (SELECT DISTINCT file_name, tag, lower(word) AS word FROM ({TOKEN_TABLE}))
)
SELECT p.word AS product, i.word AS indication, count(*) AS n_reports, p.n_files AS n_product,
       i.n_files AS n_indication
FROM named p JOIN named i USING (file_name)
WHERE p.tag = 'I-SuspectedProductName' AND i.tag = 'I-ReportedIndication' GROUP BY ALL
"""
