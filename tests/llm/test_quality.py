import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, replace_random_words, random_text, table
from tillroll.llm.logistic import fit_calibrated, sigmoid
from tillroll.llm.quality import co_train, is_acceptable
from tillroll.llm.tables import read_corpus_table


def score_documents(model, docs):
    scores_df = docs.select("doc_id", model.scores().alias("scores"))
    return scores_df.select(
        "doc_id", "scores.*", is_acceptable(F.col("scores")).alias("keep")
    )


def test_calibrated_probabilities_match_ground_truth():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(5000, 3))
    true_probs = sigmoid(features @ [2.0, -1.0, 0.0] + 0.5)
    model, _ = fit_calibrated(
        features, 1.0 * (rng.random(5000) < true_probs), np.ones(5000), 5000
    )
    assert np.abs(sigmoid(model.log_odds(features)) - true_probs).mean() < 0.02


def test_filters_low_quality_and_toxic_documents_from_holdout_set(spark, typical):
    docs, labels = (
        read_corpus_table(spark, typical, name) for name in ("documents", "labels")
    )
    model = co_train(docs, labels.where("doc_id % 3 != 0"))
    holdout_df = labels.where("doc_id % 3 = 0").toDF("doc_id", "is_good", "is_toxic")
    keep_rates_df = (
        score_documents(model, docs)
        .join(holdout_df, "doc_id")
        .groupBy("is_good", "is_toxic")
        .agg(F.expr("avg(int(keep))"))
    )
    keep_rates = {
        (is_good, is_toxic): rate for is_good, is_toxic, rate in keep_rates_df.collect()
    }
    assert (
        keep_rates[1, 0] >= 0.98 and keep_rates[0, 0] <= 0.1 and keep_rates[1, 1] <= 0.5
    )


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    # Two kinds of synthetic spam share one source. Only the uppercase kind is labelled.
    rng = random.Random(5)
    clean_docs = [(n, random_text(rng, 60), "en", "library") for n in range(600)]
    uppercase_docs = [
        (n, random_text(rng, 60).upper(), "en", "farm") for n in range(600, 900)
    ]
    numeric_docs = [
        (n, random_text(rng, 60, ["12", "ba", "ce", "34"]), "en", "farm")
        for n in range(900, 1200)
    ]
    docs = make_documents_df(spark, clean_docs + uppercase_docs + numeric_docs)
    labels = table(spark, "labels", [(n, int(n < 600)) for n in range(300, 900)])
    baseline_model, co_trained_model = (
        co_train(docs, labels, n_exchanges=n, n_words=0) for n in (0, 2)
    )
    baseline_score, co_trained_score = (
        score_documents(model, docs.where("doc_id >= 900"))
        .agg(F.avg("quality_content"))
        .first()[0]
        for model in (baseline_model, co_trained_model)
    )
    assert (
        baseline_score > 0.5
        and co_trained_score < 0.1
        and co_trained_model.n_pseudo_labels["quality", "content"] >= 600
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rng = random.Random(6)
    docs = [
        (n, random_text(rng, 40) if n % 2 else "$$$ ### " * 20, "en", "web", 200)
        for n in range(60)
    ]
    docs += [
        (60, None),
        (61, "", None, None, -1),
        (None, random_text(rng, 200_000)),
        docs[1],
    ]
    labels = [(n, n % 2, 1) for n in range(50)] + [
        (1, 1),
        (None, 0),
        (51, None),
        (999, 0),
    ]
    docs = make_documents_df(spark, docs)
    scored_rows = score_documents(
        co_train(docs, table(spark, "labels", labels), n_exchanges=1), docs
    ).collect()
    assert len(scored_rows) == 64 and all(
        0 <= row.quality <= 1 and row.toxic is None for row in scored_rows
    )
    assert all(
        row.keep == (row.doc_id is None or row.doc_id % 2)
        for row in scored_rows
        if row.doc_id not in (60, 61)
    )


def test_detects_toxic_words_despite_large_near_duplicate_cluster(spark):
    # Synthetic toxic words. A third of the rows are near-duplicates of one long text that contains only the first one.
    rng = random.Random(7)
    toxic_words = ["grbz", "krrq", "snfk"]
    texts = [
        f"{random_text(rng, 60)} {toxic_words[n // 4 % 3] if n % 4 == 0 else 'mmm'} {random_text(rng, 9)}"
        for n in range(900)
    ]
    duplicated_text = f"{random_text(rng, 900)} {toxic_words[0]}"
    docs = make_documents_df(
        spark,
        enumerate(
            [
                *texts,
                *(
                    replace_random_words(rng, duplicated_text, n % 3)
                    for n in range(450)
                ),
            ]
        ),
    )
    labels = table(
        spark, "labels", [(n, 1, int(n % 4 == 0 or n >= 900)) for n in range(300, 1350)]
    )
    scored_rows = score_documents(
        co_train(docs, labels, n_exchanges=1), docs.where("doc_id < 300")
    ).collect()
    assert [
        row.doc_id for row in scored_rows if row.keep == (row.doc_id % 4 == 0)
    ] == []


def test_detects_rare_words_in_large_toxic_vocabulary(spark):
    # Synthetic toxic words: 250 common ones, and 100 rarer ones that never co-occur with them.
    rng = random.Random(8)
    toxic_words = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=5)) for _ in range(350)
    ]
    filler_words = ["".join(rng.choices("aeiouy", k=5)) for _ in range(20_000)]
    word_pools = [toxic_words[:250]] * 5 + [toxic_words[250:]] + [filler_words] * 14
    texts = [
        " ".join([random_text(rng, 40), *rng.sample(word_pools[n % 20], 12)])
        for n in range(4400)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels = table(spark, "labels", [(n, 1, int(n % 20 < 6)) for n in range(400, 4400)])
    scored_rows = score_documents(
        co_train(docs, labels, n_exchanges=1), docs.where("doc_id < 400")
    ).collect()
    assert [
        row.doc_id for row in scored_rows if row.keep == (row.doc_id % 20 < 6)
    ] == []
