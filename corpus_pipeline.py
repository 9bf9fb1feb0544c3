"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and resample by source.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. It returns only the ``documents`` columns; the last stage adds ``epoch``. Nulls, empty texts
and duplicate rows are handled as documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import find_benchmark_matches, drop_contaminated
from tillroll.llm.mixing import mix_sources, round_robin_weights
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import co_train, is_acceptable
from tillroll.llm.queries import SOURCE_WEIGHTS
from tillroll.llm.secret_scan import build_word_ranks, redact_secrets
from tillroll.llm.tables import COLUMNS, read_corpus_table, ensure_parallelism
from tillroll.workspace import materialize

_DOCUMENT_COLUMNS = COLUMNS["documents"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifiers flag as low quality or toxic. Keep all if there are no labels."""
    docs = ensure_parallelism(docs.select(*_DOCUMENT_COLUMNS))
    return docs.where(
        is_acceptable(
            co_train(docs, read_corpus_table(spark, sf_dir, "labels")).scores()
        )
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each group of exact and near duplicates. Texts with no words never match each other."""
    return drop_near_duplicates(docs.select(*_DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = docs.select(*_DOCUMENT_COLUMNS)
    return drop_contaminated(
        docs,
        find_benchmark_matches(
            ensure_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
        ),
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the text without dropping any documents."""
    docs = ensure_parallelism(docs.select(*_DOCUMENT_COLUMNS))
    return redact_secrets(docs, build_word_ranks(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, with one row per document and ``epoch``."""
    return mix_sources(
        docs.select(*_DOCUMENT_COLUMNS), round_robin_weights(SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
