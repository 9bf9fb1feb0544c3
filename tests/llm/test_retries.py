"""Retrying a task that fails partway through its input must not change the results."""

import random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import replace_random_words, random_text, write_tables
from tests.support import assert_same_rows, rows
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.repeats import remove_repeated_passages
from tillroll.llm.tables import read_corpus_table

OPERATORS = {
    "mixing": (
        "documents",
        lambda docs: plan_mix(docs, round_robin_weights([1, 2, 3])).drop("key"),
    ),
    "near duplicates": ("documents", near_duplicate_groups),
    "repeats": (
        "documents",
        lambda docs: remove_repeated_passages(docs).select("doc_id", F.hex("kept")),
    ),
    "neighbours": (
        "embeddings",
        lambda vectors: nearest_neighbours(vectors, F.lit(True), n_curves=2, window=10),
    ),
}


def fail_first_attempt(df):
    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure made up for the test")
            yield batch.slice(len(batch) // 2)

    return df.repartition(2).mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_by_task_retries_and_repartitioning(
    spark, tmp_path, name
):
    rng = random.Random(21)
    base_texts = [random_text(rng, 120) for _ in range(20)]
    docs = [
        (n, replace_random_words(rng, base_texts[n % 20], n // 40), None, "abc"[n % 3])
        for n in range(60)
    ]
    vectors = enumerate(np.random.default_rng(21).normal(size=(200, 8)).tolist())
    table_name, operator = OPERATORS[name]
    source_df = read_corpus_table(
        spark, write_tables(tmp_path, documents=docs, embeddings=vectors), table_name
    )
    assert_same_rows(operator(fail_first_attempt(source_df)), rows(operator(source_df)))
