"""Test that larger inputs produce more tasks, not larger ones. The files are empty and sparse; only size matters."""

import pytest

from tillroll.operators import upsert
from tillroll.plans.warehouse import deduplication
from tillroll.sources.tables import read_table

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def write_sparse_gigabyte_file(path):
    with open(path, "wb") as file:
        file.truncate(1 << 30)


@pytest.mark.parametrize(
    ("job", "write"),
    [("deduplicate_lines", "replace_table"), ("copied_revenue_by_shop", "materialize")],
)
def test_deduplicating_large_table_uses_many_small_tasks(
    spark, tmp_path, monkeypatch, job, write
):
    def get_partition_counts(*_):
        return read_table(
            spark, str(tmp_path), "order_lines"
        ).rdd.getNumPartitions(), spark.conf.get(INITIAL_PARTITION_NUM_KEY)

    write_sparse_gigabyte_file(tmp_path / "order_lines.parquet")
    monkeypatch.setattr(deduplication, write, get_partition_counts)
    assert getattr(deduplication, job)(spark, str(tmp_path)) == (64, "128")
    assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None


def test_applying_large_staged_upsert_uses_many_small_tasks(
    spark, tmp_path, monkeypatch
):
    staging_dir = tmp_path / "_journal" / "staged"
    task_counts = []
    (staging_dir / "_complete").mkdir(parents=True)
    (staging_dir / "_complete" / "change-1").touch()
    write_sparse_gigabyte_file(staging_dir / "part-0.parquet")
    monkeypatch.setattr(
        upsert,
        "replace_partitions",
        lambda df, *_: task_counts.append(df.rdd.getNumPartitions()),
    )
    upsert.UpsertTable(
        spark, str(tmp_path), "amount int, part string", "part"
    ).recover()
    assert task_counts == [64]
