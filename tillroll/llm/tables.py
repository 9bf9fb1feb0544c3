"""The Parquet tables of a text corpus, each stored as ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition by the first column if the DataFrame has fewer partitions than the default parallelism."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, df.columns[0])
        if df.rdd.getNumPartitions() < n_cores
        else df
    )
