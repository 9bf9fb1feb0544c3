"""Replay stored tables as streams, to backfill a streaming job or incrementally process a growing table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.filesystem import HadoopPath
from tillroll.operators.arrivals import load_conditions
from tillroll.session import clone_session_with_defaults, small_file_settings
from tillroll.sinks.parquet_tables import SPLIT_BYTES, replace_partitioned_table
from tillroll.sources.csv_folder import UNLIMITED_FILE_AGE
from tillroll.sources.sales import enrich
from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.streaming.runner import StreamingJob, start, stream_settings
from tillroll.workspace import create_scratch_folder

BATCH_BYTES = 1 << 30
REPLAY_LOADS = 3


class Replay:
    """Runs a streaming job over the tables in a data directory, in batches of up to roughly ``batch_bytes``.

    The checkpoint is stored in ``folder``. Rerunning with the same folder resumes from the checkpoint and processes
    newly added rows, regardless of their timestamps. An error is raised if rows were removed from a table.

    A directory table is streamed directly from its files, which must be immutable. A single-file table cannot be
    streamed in parts and can only grow by being rewritten, so its new rows are staged as time-ordered loads.
    Both cases produce at least ``min_batches`` batches, provided the table can be split into that many.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        batch_bytes: int = BATCH_BYTES,
        min_batches: int = REPLAY_LOADS,
    ):
        self.folder = folder or create_scratch_folder(spark, "replay")
        split_conf = {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
        self._spark = clone_session_with_defaults(
            spark, stream_settings(spark) | small_file_settings(spark) | split_conf
        )
        self._data_dir = data_dir
        self._batch_bytes = batch_bytes
        self._min_batches = min_batches

    def run(self, job: StreamingJob, source: DataFrame) -> None:
        """Run the job on a source built from this replay's streams until all available rows are processed."""
        start(job, source, f"{self.folder}/checkpoint").awaitTermination()

    def sales(self, *columns: str, table: str = "order_lines") -> DataFrame:
        """Stream and enrich a table of order lines. ``columns`` lists the source columns the job requires."""
        return enrich(self.stream(table, columns))

    def stream(
        self, table: str, columns: Sequence[str] = (), time_column: str = "arrived_at"
    ) -> DataFrame:
        """Read a table as a stream. If ``columns`` is given, any other column except ``time_column`` may be null."""
        source = self._path(table_path(self._data_dir, table))
        loads_dir = f"{self.folder}/loads/{table}"
        size_bytes = source.size_bytes()
        n_batches = max(self._min_batches, math.ceil(size_bytes / self._batch_bytes))
        reader = self._spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        manifest_dir = f"{self.folder}/files/{table}"
        if self._path(manifest_dir).exists() or (
            size_bytes and source.is_folder() and not self._path(loads_dir).exists()
        ):
            self._note_files(str(source), manifest_dir)
            return reader.option(
                "maxBytesPerTrigger", size_bytes // n_batches + 1
            ).parquet(str(source))
        version_dir = self._path(f"{loads_dir}/{size_bytes}-{source.modified_millis()}")
        if not version_dir.exists():
            df = read_table(self._spark, self._data_dir, table)
            df = df.select(*dict.fromkeys([*(columns or df.columns), time_column]))
            self._write_loads(
                self._not_yet_in(loads_dir, df), time_column, n_batches
            ).move_to(version_dir)
        return reader.option("maxFilesPerTrigger", 1).parquet(
            loads_dir, recursiveFileLookup=True
        )

    def _note_files(self, table: str, manifest_dir: str) -> None:
        files = self._spark.read.load(
            table, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")
        self._not_yet_in(manifest_dir, files).write.parquet(manifest_dir, mode="append")

    def _not_yet_in(self, path: str, df: DataFrame) -> DataFrame:
        """Return rows not yet stored at ``path``, preserving duplicates. Raise if ``df`` is missing any stored row."""
        if not self._path(path).exists():
            return df
        existing_df = self._spark.read.schema(df.schema).parquet(
            path, recursiveFileLookup=True
        )
        if not existing_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"The table no longer holds all that {self.folder} took from it. Start in a new folder."
            )
        return df.exceptAll(existing_df)

    def _write_loads(self, df: DataFrame, time_column: str, n_loads: int) -> HadoopPath:
        """Stage one file per load, setting modification times so that the stream reads them in order."""
        staging_dir = f"{self.folder}/waiting"
        cases = (
            f"WHEN {cond} THEN {load}"
            for load, cond in enumerate(load_conditions(df, time_column, n_loads))
        )
        loads_df = df.withColumn("load", F.expr(f"CASE {' '.join(cases)} END"))
        # Small row groups let all cores read a load in parallel.
        options = {"parquet.block.row.count.limit": "50000"}
        replace_partitioned_table(
            loads_df.repartitionById(n_loads, "load"),
            staging_dir,
            "load",
            options=options,
        )
        partition_names = [
            name
            for name in self._path(staging_dir).child_names()
            if name.startswith("load=")
        ]
        for name in partition_names:
            for file in self._path(f"{staging_dir}/{name}").child_names():
                self._path(f"{staging_dir}/{name}/{file}").set_modified_millis(
                    1000 * (int(name.removeprefix("load=")) + 1)
                )
        if not partition_names:
            # Write an empty file to trigger a batch; otherwise the job would publish nothing.
            df.limit(0).write.parquet(staging_dir, mode="overwrite")
        return self._path(staging_dir)

    def _path(self, path: str) -> HadoopPath:
        return HadoopPath(self._spark, path)
