"""All passwords, tokens and keys in these tests are fake."""

import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import find_secrets_by_pattern
from tests.llm.corpus import make_documents_df, read_table_rows, write_tables
from tests.support import assert_same_rows
from tillroll.llm.guess_cost import (
    Segment,
    bits_per_character,
    find_min_cost_segmentation,
    guess_bits,
    match_patterns,
    word_ranks,
)
from tillroll.llm.queries import document_secrets
from tillroll.llm.secret_scan import (
    _prefilter_texts,
    build_word_ranks,
    redact_secrets,
    scan,
)

WORD_RANKS = word_ranks(["horse", "battery"])


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("", []),
        ("Horse19.03.1987", [("word", "Horse"), ("date", "19.03.1987")]),
        ("p@ssw0rdzxcvbnm", [("word", "p@ssw0rd"), ("walk", "zxcvbnm")]),
        (
            "k9k9k9k9batteryQ#x",
            [("repeat", "k9k9k9k9"), ("word", "battery"), ("brute", "Q#x")],
        ),
    ],
)
def test_segments_password_by_pattern(value, expected):
    assert [
        (segment.kind, value[segment.start : segment.end])
        for segment in find_min_cost_segmentation(value, WORD_RANKS)
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["horse", "pass", "word", "2019", "0101", "asdf", "aa", "İ", "7", "!"]
        ),
        max_size=6,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    matches = list(match_patterns(value, WORD_RANKS))

    @cache
    def min_cost_from(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [
            Segment("brute", start, end, (end - start) * bits_per_character(value))
            for end in ends
        ]
        candidates += [segment for segment in matches if segment.start == start]
        return min(
            (
                guess_bits([candidate]) + min_cost_from(candidate.end)
                for candidate in candidates
            ),
            default=0,
        )

    segments = find_min_cost_segmentation(value, WORD_RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert guess_bits(segments) == pytest.approx(min_cost_from(0))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pwd = 'horse battery'", [("weak", "horse battery")]),
        ("My passphrase is Summer2019!, honestly", [("weak", "Summer2019!")]),
        ("db://admin:x9$Lq7!vTz2R@host.example/db", [("strong", "x9$Lq7!vTz2R")]),
        ("The password is required. The token is self-explanatory.", []),
        ("password: ${DB_PASSWORD} pwd=******** secret: <yours here>", []),
    ],
)
def test_classifies_candidate_credentials_by_guess_cost(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end, _ in scan(text, WORD_RANKS, 50.0)
    ] == expected


def test_fixed_patterns_match_reference_regexes(spark, typical, tmp_path):
    rng = random.Random(9)
    fragments = [
        "PassWord",
        "api_key",
        "to\N{KELVIN SIGN}en",
        "token",
        " = ",
        ":",
        '"',
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "A1" * 8, "a0" * 6, "abcde"]
    docs = [(-n, "".join(rng.choices(fragments, k=25))) for n in range(1, 600)]
    docs += [
        (None, None),
        (10**6, ""),
        (10**6, ""),
        (10**6 + 1, "x " * 10**6 + "token=" + "ab12" * 5000),
    ]
    docs += [doc[:2] for doc in read_table_rows(typical, "documents")]
    texts = dict(docs)
    actual = document_secrets(spark, write_tables(tmp_path, documents=docs)).collect()
    assert len(actual) == len(docs)
    for row in actual:
        expected = find_secrets_by_pattern(texts[row.doc_id])
        spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert row[1:4] == tuple(
            sum(kind == finding[0] for finding in expected)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span.startswith(("a", "h"))
        ] == spans


def test_matches_corpus_words_and_redacts_secrets(spark):
    clean_text = "Zanzibar, zanzibar."
    text_with_secrets = "é pwd=zanzibarqwerty token: abcdef!g"
    docs = [
        (1, clean_text, None, None, 7),
        (2, text_with_secrets, None, None, 0),
        (3, None),
    ]
    docs = make_documents_df(spark, docs)
    ranks = build_word_ranks(docs)
    assert [
        segment.kind for segment in find_min_cost_segmentation("zanzibarqwerty", ranks)
    ] == ["word", "word"]
    expected = [
        (1, clean_text, 7, "extra"),
        (2, "é pwd=[SECRET] token: [SECRET]", 30, "extra"),
        (3, None, None, "extra"),
    ]
    assert_same_rows(
        redact_secrets(docs, ranks).select("doc_id", "text", "n_chars", "key"), expected
    )


def test_assignment_span_starts_at_key_and_detection_depends_on_value(spark, tmp_path):
    result_df = document_secrets(
        spark,
        write_tables(
            tmp_path, documents=[(1, f'é Token = "{"a1" * 12}" secret=short')]
        ),
    )
    assert result_df.first()[1:5] == (
        1,
        0,
        1,
        hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest(),
    )


def test_prefilter_preserves_candidate_texts_in_sliced_batch():
    texts = pa.array(
        ["left out", "token=abcdefg", "plain", None, "secret=zzzzzzzz"]
    ).slice(1)
    assert _prefilter_texts(texts) == ["token=abcdefg", None, None, "secret=zzzzzzzz"]
