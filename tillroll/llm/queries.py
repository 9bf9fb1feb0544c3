"""Jobs that run each operator with its production parameters on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_benchmark_matches
from tillroll.llm.language import train_language_model
from tillroll.llm.main_text import main_text_column, train_extractor
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.perspectives import rotate_perspectives
from tillroll.llm.quality import co_train, is_acceptable
from tillroll.llm.repeats import remove_repeated_passages
from tillroll.llm.rows import row_key
from tillroll.llm.secret_scan import PATTERN_KINDS, build_word_ranks, find_secrets
from tillroll.llm.tables import read_corpus_table, ensure_parallelism

SOURCE_WEIGHTS = (1, 2, 3)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the corresponding loss mask."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and toxicity with co-trained classifiers, and flag whether to keep it."""
    docs = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    model = co_train(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.scores().alias("scores"))
    return scored.select(
        "doc_id", is_acceptable(F.col("scores")).alias("keep"), "scores.*"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating passages of 50+ bytes against earlier documents."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which item has the highest coverage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        ensure_parallelism(docs), read_corpus_table(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.expr("min(struct(-coverage, item_id)).item_id AS item_id"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select(row_key().alias("key"))
        .join(match_stats, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "item_id",
            "nvl(coverage, 0) AS coverage",
            "nvl(reparameterised, false) AS reparameterised",
        )
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = ensure_parallelism(pages).select(
        "page_id", "url", main_text_column(train_extractor(pages)).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document for a corpus-sized mix, capped at three epochs per source."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
    ).drop("key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and near-duplicate count, using five-word shingles and a 0.8 Jaccard threshold."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), count_links=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    )
    model = train_language_model(docs.where("NOT held_out"))
    predictions = ensure_parallelism(docs).select(
        "doc_id", "held_out", model.predict().alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    docs = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    scanned = docs.select(
        "doc_id",
        find_secrets(build_word_ranks(docs), whole_matches=True).alias("found"),
    )
    pattern_findings = F.filter(
        "found", lambda finding: finding["kind"].isin(*PATTERN_KINDS)
    )
    return scanned.select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(found, f -> f.kind = '{kind}'))) AS n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_findings(pattern_findings), 256).alias("base_sha256"),
        _format_findings(F.col("found")).alias("spans"),
        F.array_min("found.guess_bits").alias("min_guess_bits"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each vector whose id is divisible by 100."""
    return nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def _format_findings(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        ),
        ",",
    )
