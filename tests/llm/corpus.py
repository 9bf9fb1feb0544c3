"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row block node label size copies epoch rank score lot y count part message perspective point vector item
    template content metadata weight target grams answer
""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu é ñ".split()


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing trailing columns are filled with nulls."""
    records = [dict(zip(SCHEMAS[name], row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name].items()))


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(arrow_table(name, rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "documents", rows)


def write_tables(output_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def random_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(random_words(rng, n_words, syllables))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)
