import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.brute_force import capped_shares
from tests.llm.corpus import make_documents_df, random_text, read_table_rows
from tests.support import assert_same_rows, rows
from tillroll.llm.mixing import (
    fixed_weights,
    mix_sources,
    plan_mix,
    round_robin_weights,
)
from tillroll.llm.queries import source_mix


def assert_mix_matches_targets(plan, docs):
    expected_sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in docs
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    rows_by_source = defaultdict(list)
    for row in sorted(plan, key=lambda row: (row.source is None, row.source)):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = capped_shares(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sizes)}
    )
    for source, source_rows in rows_by_source.items():
        expected_copies = targets[source] / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert all(
            math.floor(expected_copies) <= row.copies <= math.ceil(expected_copies)
            for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_mix_approximates_source_targets_on_typical_dataset(spark, typical):
    assert_mix_matches_targets(
        source_mix(spark, typical).collect(), read_table_rows(typical, "documents")
    )


def test_caps_cascade_and_plan_is_independent_of_partitioning(spark, no_shortcuts):
    rng = random.Random(3)
    counts = {
        "hot": 900,
        "Z": 5,
        "a": 45,
        "é": 60,
        "😀": 200,
        "\uffff": 30,
        "": 3,
        None: 20,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (doc_id, random_text(rng, rng.randint(0, 40)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [
        docs[0],
        (None, "no\x0bid", None, "a"),
        (-1, None, None, "mute"),
        (-2, "w " * 5000, None, "hot"),
    ]
    plan_df, repartitioned_plan_df = (
        plan_mix(
            make_documents_df(spark, docs).repartition(n),
            round_robin_weights([1, 2, 3]),
        )
        for n in (1, 5)
    )
    assert_mix_matches_targets(plan_df.collect(), docs)
    assert_same_rows(repartitioned_plan_df, rows(plan_df))


def test_mix_emits_one_row_per_sampled_copy(spark):
    docs = [
        (1, "a b", None, "rare"),
        (1, "a b", None, "rare"),
        (2, "w " * 8, None, "unwanted"),
        (3, "", None, None),
    ]
    mixed_df = mix_sources(make_documents_df(spark, docs), fixed_weights({"rare": 1}))
    assert_same_rows(
        mixed_df.select("doc_id", "copies", "epoch"),
        [(1, "extra", epoch) for epoch in range(1, 7)],
    )
