"""Batch and streaming readers that load a folder of shop CSV files as sales lines.

Every file is read as one or more *chunks* of content, and all chunks are split and parsed by the same expressions.
A file's size or name only determines how it is read: whole by Spark, or in byte ranges by ``read_pieces``.
Spark's CSV source is not used because it handles blank lines, line endings and very wide rows differently.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.filesystem import HadoopPath, glob_to_regex
from tillroll.functions.file_names import base_name, to_delivered_name, percent_decode
from tillroll.session import clone_session_with_defaults, small_file_settings
from tillroll.sources.files import LARGE_FILE_BYTES, parse_lines, split_in_place
from tillroll.sources.folders import list_paths, read_pieces
from tillroll.sources.sales import CSV_DIALECT, HEADER_NAMES, LINE_FIELDS, enrich

CSV_FILES = "*.csv"

# Spark builds a parser for every file, and its default buffer is far larger than a shop file.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "pathGlobFilter": CSV_FILES,
    "inputBufferSize": "16384",
}

# Delivery preserves modification times, and by default a stream skips files over a week older than the newest.
UNLIMITED_FILE_AGE = "3650000d"

_SOURCE_FILE_COLUMNS = ("input_file", "file_name")
_HIDDEN_FILE_GLOB = "[_.]*"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CAN_READ_WHOLE = f"_metadata.file_size <= {LARGE_FILE_BYTES} AND NOT contains(_metadata.file_name, ':')"
# By default a stream caches only 10,000 unprocessed files, and then lists the whole folder again.
_UNLIMITED_FILES_PER_BATCH = (1 << 31) - 1
_STREAM_SETTINGS = {
    # By default Spark launches a job to look up file sizes for any batch of over 32 files.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # The stream's only shuffle has a fixed partition count, so adaptive replanning of each batch has no benefit.
    "spark.sql.adaptive.streaming.stateless.enabled": "false",
    # By default every tenth batch rewrites the log of all processed files, which soon dominates the batch time.
    "spark.sql.streaming.fileSource.log.compactInterval": "1000",
    # Every batch is replanned, and filters inferred from the parsed fields cannot be pushed down to the scan.
    "spark.sql.constraintPropagation.enabled": "false",
    # Reading a batch of small files costs less than launching a task on every core.
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def load_sales(
    spark: SparkSession, folder: str, pattern: str = CSV_FILES, nested: bool = False
) -> DataFrame:
    """Read the files in a folder as enriched lines, with ``input_file`` and ``file_name`` columns.

    ``pattern`` is a file name glob, and fields are mapped by position. With ``nested``, subfolders are read
    recursively and their names may supply the shop id.
    """
    return _parse_sales(
        load_file_chunks(spark, folder, pattern, nested),
        "input_file" if nested else "file_name",
    )


def load_file_chunks(
    spark: SparkSession,
    folder: str,
    pattern: str = CSV_FILES,
    nested: bool = False,
    with_empty: bool = False,
) -> DataFrame:
    """Read a folder as chunks of ``content``, each with its file's header, ``input_file`` and ``file_name``."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=nested
    )
    # The metadata filter is evaluated against the file listing, so this does not trigger a job.
    needs_fallback = files.where(f"NOT ({_CAN_READ_WHOLE})").rdd.getNumPartitions() > 0
    if not (
        needs_fallback
        or nested
        or with_empty
        or HadoopPath(spark, folder).count_children(_HIDDEN_FILE_GLOB, pattern)
    ):
        return _whole_file_chunks(files)
    name = base_name("path")
    is_fallback = ~F.col("size_bytes").between(1, LARGE_FILE_BYTES) | name.rlike(
        "^[_.]|:"
    )
    fallback_files = list_paths(spark, folder, nested).where(
        name.rlike(glob_to_regex(spark, pattern)) & is_fallback
    )
    return _whole_file_chunks(files).union(_byte_range_chunks(fallback_files, folder))


def stream_sales(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream a landing folder's ``*.csv`` files with the ``load_sales`` schema, processing each file name once.

    Producers must write a file with a different extension and then rename it. Spark's file source ignores names
    that start with ``_`` or ``.``. ``land_files`` stores those under an alias; any others trigger a warning here.
    """
    if n_hidden := HadoopPath(spark, folder).count_children(
        _HIDDEN_FILE_GLOB, CSV_FILES
    ):
        warnings.warn(
            f"{n_hidden} CSV files in {folder} start with '_' or '.' and are not streamed.",
            stacklevel=2,
        )
    reader = clone_session_with_defaults(
        spark, _STREAM_SETTINGS | small_file_settings(spark)
    ).readStream
    reader = reader.options(
        pathGlobFilter=CSV_FILES,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    files = reader.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        maxCachedFiles=_UNLIMITED_FILES_PER_BATCH,
    )
    metadata = [
        _decoded_file_name().alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
    ]
    whole_files = files.where(_CAN_READ_WHOLE)
    fallback_files = files.where(f"NOT ({_CAN_READ_WHOLE})")
    # A single name with a glob character, such as "a[1].csv", makes Spark scan every file in its batch twice.
    # Files that Spark has already read therefore also pass through read_pieces, which deduplicates them.
    all_files = whole_files.select(*metadata, "content").unionByName(
        fallback_files.select(*metadata), allowMissingColumns=True
    )
    return _parse_sales(_byte_range_chunks(all_files, folder), "file_name")


def read_with_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read files that share an unknown schema, inferring column names from the header and types from the data.

    The order id is read as a string; otherwise one fractional id would turn every id into a double like ``2.0210E15``.
    """
    schema = spark.read.options(**CSV_READ_OPTIONS).csv(folder, inferSchema=True).schema
    id_header = HEADER_NAMES["order_id"].lower()
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.strip().lower() == id_header
            else field
        )
        for field in schema
    ]
    return spark.read.options(**CSV_READ_OPTIONS).csv(folder, schema=StructType(fields))


def _parse_sales(chunks: DataFrame, file_column: str) -> DataFrame:
    return enrich(
        parse_lines(split_in_place(chunks, _SOURCE_FILE_COLUMNS)).select(
            *LINE_FIELDS, *_SOURCE_FILE_COLUMNS
        ),
        file_column,
    )


def _whole_file_chunks(files: DataFrame) -> DataFrame:
    source_columns = {
        "input_file": percent_decode("_metadata.file_path"),
        "file_name": _decoded_file_name(),
    }
    return _select_chunk_columns(
        files.where(_CAN_READ_WHOLE).withColumns(source_columns)
    )


def _byte_range_chunks(files: DataFrame, folder: str) -> DataFrame:
    root = str(HadoopPath(files.sparkSession, folder)).rstrip("/")
    source_columns = {
        "input_file": F.concat(F.lit(f"{root}/"), "path"),
        "file_name": base_name("path"),
    }
    return _select_chunk_columns(read_pieces(files, folder).withColumns(source_columns))


def _select_chunk_columns(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        "input_file",
        to_delivered_name("file_name").alias("file_name"),
        F.col("content").cast("string"),
    )


def _decoded_file_name() -> Column:
    return percent_decode("_metadata.file_name")
