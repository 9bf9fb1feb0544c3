import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import jaccard_groups, link_counts
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    random_text,
    read_table_rows,
    random_words,
)
from tests.support import assert_same_rows
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillroll.llm.partenum import PackedSets, Signatures
from tillroll.llm.queries import near_duplicates


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([64, 60, 30]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature_for_any_ranking(
    n_common, left_fraction, n_bits, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(1, 2**n_bits, n_common + n_common // 4, np.uint64)
    split_index = n_common + int(left_fraction * (n_common // 4))
    left = np.sort(values[:split_index])
    right = np.sort(np.append(values[:n_common], values[split_index:]))
    signatures = Signatures(
        PackedSets(np.append(left, right), np.cumsum([0, len(left), len(right)])),
        Fraction(4, 5),
    )
    unique_hashes, inverse, counts = np.unique(
        signatures.hashes[signatures.filled], return_inverse=True, return_counts=True
    )
    selected_signatures = signatures.kept(
        (counts - 1 + rng.integers(0, 3, len(unique_hashes)))[inverse]
    )
    assert set(selected_signatures.of(0)) & set(selected_signatures.of(1))


def test_threshold_is_exact_and_edge_cases_are_grouped_as_documented(spark):
    words = [f"w{i}" for i in range(104)]
    docs = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, "Two  WORDS"),
        (5, "\ttwo\x0bwords\r\n"),
        (6, "two\N{NO-BREAK SPACE}words"),
        (7, "É"),
        (8, "é"),
        (9, " "),
        (10, None),
        (11, "a a a a a a a a"),
        (11, "a a a a a a a a"),
        (None, "a a a a a"),
        (12, "a a a a"),
    ]
    expected = [
        (1, 100, 1),
        (2, 80, 1),
        (3, 79, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 0, 9),
    ]
    expected += [(10, 0, 10), (11, 1, 11), (11, 1, 11), (None, 1, 11), (12, 1, 12)]
    assert_same_rows(near_duplicate_groups(make_documents_df(spark, docs)), expected)
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, docs)).select(
        "doc_id", "key", "label"
    )
    assert_same_rows(
        deduplicated_df,
        [(doc_id, "extra", "extra") for doc_id in (1, 3, 4, 6, 7, 8, 9, 10, 11, 12)],
    )


@pytest.mark.parametrize(("percent", "tile_shingles"), [(80, 6000), (50, 500_000)])
def test_large_groups_chains_and_templates_match_brute_force(
    spark, no_shortcuts, percent, tile_shingles
):
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    other_text = random_text(rng, 100)
    template = random_text(rng, 90)
    words = random_words(rng, 500)
    texts = [replace_random_words(rng, base_text, 1) for _ in range(150)] + [
        replace_random_words(rng, other_text, n % 4) for n in range(100)
    ]
    texts += [f"{template} {random_text(rng, rng.randint(8, 40))}" for _ in range(80)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [
        long_text := random_text(rng, 40_000),
        replace_random_words(rng, long_text, 500),
        replace_random_words(rng, long_text, 3000),
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, docs),
        percent / 100,
        5,
        tile_shingles,
        block_bytes=80_000,
    )
    assert_same_rows(groups_df, jaccard_groups(docs, percent))


def test_links_are_counted_once_across_tiles(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    words = random_words(rng, 200)
    texts = [replace_random_words(rng, base_text, n % 3) for n in range(60)] + [
        " ".join(words[n : n + 100]) for n in range(0, 99, 4)
    ]
    docs = [
        *enumerate([*texts, texts[1], "twice", "Twice", "alone", "", "", None]),
        (0, base_text),
        (None, base_text),
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, docs), tile_shingles=5000, count_links=True
    )
    assert_same_rows(
        groups_df,
        [
            (*row, n)
            for row, n in zip(jaccard_groups(docs), link_counts(docs), strict=True)
        ],
    )


def test_groups_match_brute_force_on_typical_dataset(spark, typical):
    docs = [doc[:2] for doc in read_table_rows(typical, "documents")]
    expected = [
        (*row, n)
        for row, n in zip(jaccard_groups(docs), link_counts(docs), strict=True)
    ]
    assert_same_rows(near_duplicates(spark, typical), expected)
