from collections import Counter

import corpus_pipeline
from tercet.llm.queries import TABLE_SCHEMAS, WORD_TOKENIZER
from tercet.llm.secret_scan import find_secrets
from tercet.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    fetch_sql_rows,
    unpack_token_ids,
    with_clashing_columns,
)
from tests.support import create_df


def run_stages(spark, rows, data_dir):
    docs_df = with_clashing_columns(create_df(spark, rows, TABLE_SCHEMAS["documents"]))
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    corpus = fetch_sql_rows("FROM documents", data_dir)
    high_quality_rows = fetch_sql_rows(
        "SELECT text FROM documents NATURAL JOIN labels WHERE quality = 1", data_dir
    )
    text = max(
        (text for (text,) in high_quality_rows if not find_secrets(text)), key=len
    )
    # Synthetic rows: an exact duplicate, a near duplicate, low-quality text, and an excerpt with a fake credential.
    injected = {
        9001: text.replace(" ", "  ", 1),
        9002: text + " The end.",
        9003: text.upper().replace(" ", "!! "),
        9004: text[:2000] + " password=not-a-real-one " + text[2000:3000],
        None: text[-3000:],
    }
    edge_cases = [*injected.items(), *enumerate(EDGE_CASE_TEXTS, start=9100)]
    rows = [
        *corpus,
        *corpus[:50],
        *((doc_id, text, None, None, None) for doc_id, text in edge_cases),
    ]
    *stage_dfs, packed_df = run_stages(spark, rows, data_dir)
    assert len({tuple(docs.dtypes) for docs in stage_dfs}) == 1

    quality_filtered, deduped, near_deduped, redacted = (
        docs.collect() for docs in stage_dfs
    )
    retained_ids = [
        {r.doc_id for r in docs} & injected.keys()
        for docs in (quality_filtered, deduped, near_deduped)
    ]
    assert retained_ids == [{9001, 9002, 9004, None}, {9002, 9004, None}, {9004, None}]
    assert set(quality_filtered) > set(deduped) > set(near_deduped) and len(
        set(deduped)
    ) == len(deduped)
    assert {row.score for row in redacted} == {"extra"} and len(redacted) == len(
        near_deduped
    )
    assert all(
        not find_secrets(r.text) and r.n_chars == len(r.text)
        for r in redacted
        if r.text
    )
    assert {r.text for r in near_deduped if not find_secrets(r.text or "")} <= {
        r.text for r in redacted
    }

    token_ids_by_doc = {}
    for piece in packed_df.orderBy("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            unpack_token_ids(piece.token_ids)
        )
    assert token_ids_by_doc == {
        row.doc_id: [*reference_token_ids(WORD_TOKENIZER, row.text), 0]
        for row in redacted
    }


def test_all_stages_handle_empty_input(spark, tiny_dir):
    assert [df.count() for df in run_stages(spark, [], tiny_dir)] == [0] * 5


def test_end_to_end_run_packs_sequences_efficiently(spark, tiny_dir):
    sequence_lengths = Counter()
    for piece in corpus_pipeline.run(spark, tiny_dir).collect():
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.95 * 2048 * len(sequence_lengths)
