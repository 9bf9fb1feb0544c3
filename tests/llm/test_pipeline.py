"""All documents in these tests, including low-quality text and secrets, are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMAS,
    make_documents_df,
    replace_random_words,
    random_text,
    write_tables,
)
from tests.support import rows
from tillroll.llm import queries
from tillroll.session import run_concurrently

JOBS = [
    queries.chat_perspectives,
    queries.quality_scores,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.page_main_text,
    queries.source_mix,
    queries.near_duplicates,
    queries.document_languages,
    queries.document_secrets,
    queries.embedding_neighbours,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(13)
    benchmark_text = random_text(rng, 25)
    texts = {n: random_text(rng, 120) for n in range(80)} | {
        n: "### ".join(random_text(rng, 60).split()) for n in range(80, 110)
    }
    texts |= {
        110: texts[3],
        111: replace_random_words(rng, texts[4], 1),
        112: f"{random_text(rng, 90)} {benchmark_text}",
        113: None,
        114: "",
    }
    texts |= {
        115: f"{random_text(rng, 120)} token = 'abc123xyz'",
        None: random_text(rng, 30_000),
    }
    docs = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(n < 80), 0) for n in range(0, 110, 2)]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])

    docs, removed_ids = [*docs, docs[5]], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, make_documents_df(spark, docs), data_dir)
        assert result_df.columns == list(SCHEMAS["documents"])
        input_docs, docs = docs, rows(result_df)
        removed_ids[name] = {doc[0] for doc in input_docs} - {doc[0] for doc in docs}
    assert (
        list(removed_ids.values()) == [set(range(80, 110)), {110, 111}, {112}, set()]
        and len(docs) == 84
    )
    changed_texts = {doc_id: text for doc_id, text, *_ in docs if text != texts[doc_id]}
    assert changed_texts == {115: texts[115].replace("abc123xyz", "[SECRET]")}

    mixed_docs = rows(
        corpus_pipeline.mix(
            spark,
            make_documents_df(spark, [doc for doc in docs if doc[0] is not None]),
            data_dir,
        )
    )
    word_counts = [
        sum(len((doc[1] or "").split()) for doc in mixed_docs if doc[3] == source)
        for source in ("a", "b", None)
    ]
    assert {doc[:-1] for doc in mixed_docs} <= set(docs)
    assert word_counts == pytest.approx([1620, 3241, 4861], abs=125)


def test_empty_tables_return_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert not any(
        run_concurrently(spark, lambda job: rows(job(spark, data_dir)), JOBS).values()
    )
