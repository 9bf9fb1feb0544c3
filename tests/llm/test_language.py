import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, random_text, read_table_rows
from tests.support import rows
from tillroll.llm.language import train_language_model
from tillroll.llm.queries import document_languages

# Synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na".split(),
    "bb": "ka sch ung ei to".split(),
    "cc": "при вет ми р 語".split(),
}


def generate_examples(rng, n_per_language):
    return [
        (0, random_text(rng, rng.randint(3, 30), syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_language)
    ]


def predict_languages(model, docs):
    return rows(docs.select(model.predict().alias("guess")).select("guess.*"))


def test_predicts_language_of_held_out_documents(spark, typical):
    expected_langs = {
        doc_id: lang for doc_id, _, lang, *_ in read_table_rows(typical, "documents")
    }
    predictions = document_languages(spark, typical).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in expected_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def char_ngrams(text):
        return {
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }

    def kernel(left, right):
        a = char_ngrams(f" {left} ")
        b = char_ngrams(f" {right} ")
        return len(a & b) / (len(a) * len(b)) ** 0.5

    rng = random.Random(7)
    train_docs = generate_examples(rng, 8)
    test_docs = generate_examples(rng, 3)
    gram, cross_kernel = (
        np.array([[kernel(a[1], b[1]) for b in train_docs] for a in split])
        for split in (train_docs, test_docs)
    )
    one_hot_labels = np.array(
        [[lang == name for name in SYLLABLES] for *_, lang in train_docs]
    )
    outputs = np.maximum(
        cross_kernel
        @ np.linalg.solve(gram + 0.1 * np.eye(len(train_docs)), one_hot_labels),
        0,
    )
    model = train_language_model(make_documents_df(spark, train_docs), ridge=0.1)
    langs, scores = zip(
        *predict_languages(model, make_documents_df(spark, test_docs)), strict=True
    )
    assert list(langs) == [lang for *_, lang in test_docs]
    assert scores == pytest.approx(outputs.max(axis=1) / outputs.sum(axis=1), abs=0.01)


def test_rare_language_is_sampled_and_texts_without_letters_are_undetermined(spark):
    rng = random.Random(8)
    train_docs = generate_examples(rng, 6) + [
        (1, random_text(rng, 20, SYLLABLES["aa"]), "aa") for _ in range(2000)
    ]
    train_docs += [train_docs[0]] * 50 + [
        (2, None, "dd"),
        (3, "42", "dd"),
        (None, "kaki", None),
    ]
    model = train_language_model(
        make_documents_df(spark, train_docs), max_examples=60, n_landmarks=24
    )
    texts = [None, "", "12 + 3 …", "ПРИВЕТ МИР", "語", "schung " * 200_000]
    predictions = predict_languages(model, make_documents_df(spark, enumerate(texts)))
    assert model.languages == list(SYLLABLES) and predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:]] == ["cc", "cc", "bb"]


def test_classifies_very_long_texts_with_large_character_sets(spark):
    # Synthetic texts of random Hangul and Han characters.
    rng = random.Random(9)
    scripts = {"ko": range(0xAC00, 0xAC00 + 2000), "zh": range(0x4E00, 0x4E00 + 3000)}

    def generate_text(lang, n_chars):
        return "".join(map(chr, rng.choices(scripts[lang], k=n_chars)))

    model = train_language_model(
        make_documents_df(
            spark,
            [
                (0, generate_text(lang, 400), lang)
                for lang in scripts
                for _ in range(40)
            ],
        )
    )
    predictions = predict_languages(
        model,
        make_documents_df(
            spark, [(0, generate_text(lang, 1_000_000)) for lang in scripts]
        ),
    )
    assert [lang for lang, _ in predictions] == list(scripts) and all(
        score > 0.9 for _, score in predictions
    )
