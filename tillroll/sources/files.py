"""Shared line splitting and parsing for DataFrames that hold one file's content per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import field_text, leading_fields, split_fields
from tillroll.sources.sales import CSV_DIALECT, LINE_FIELDS, TEXT_SCHEMA, parse_numbers

LARGE_FILE_BYTES = 1 << 20
LINES_PER_BLOCK = 2000
_MAX_FIELDS = 1 << 16

# Twice as fast as splitting on a regex.
_ALL_LINES = r"split(replace(content, '\r\n', '\n'), '\n')"


def header_line() -> Column:
    """Return the first line of ``content``, without its byte order mark or line ending."""
    return F.regexp_replace(
        F.substring_index("content", "\n", 1), r"^\x{FEFF}|\r\z", ""
    )


def data_line_array() -> Column:
    """Return the non-blank lines of ``content`` after the header as an array, for light use without an explode."""
    return F.expr(
        f"filter({_ALL_LINES}, (line, index) -> index > 0 AND trim(line) != '')"
    )


def data_lines(files: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Return one row per non-blank line after the header, with the ``keep`` columns, ``line_no`` and ``line``.

    ``line_no`` is the 1-based line number in the original file. Small files are split without a shuffle. Large
    files are repartitioned in blocks of lines to spread parsing across tasks.
    """
    is_large = F.expr(f"octet_length(content) > {LARGE_FILE_BYTES}")
    blocks_expr = f"transform(sequence(1, size(lines), {LINES_PER_BLOCK}), first -> slice(lines, first, {LINES_PER_BLOCK}))"
    large_file_blocks = (
        _as_one_block(files.where(is_large), keep)
        .selectExpr(*keep, f"posexplode_outer({blocks_expr}) AS (block, lines)")
        .repartition(*keep, "block")
    )
    return _explode_numbered_lines(
        _as_one_block(files.where(~is_large), keep).union(large_file_blocks), keep
    )


def split_in_place(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Split files like ``data_lines``, but without a shuffle. Use for files that are known to be small."""
    return _explode_numbered_lines(_as_one_block(files, keep), keep)


def _as_one_block(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    return files.selectExpr(*keep, "0 AS block", f"{_ALL_LINES} AS lines")


def _explode_numbered_lines(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    # With a non-outer explode, Spark would split each file a second time to check that the array is non-empty.
    return (
        blocks.selectExpr(*keep, "block", "posexplode_outer(lines) AS (index, line)")
        .selectExpr(
            *keep, f"bigint(block) * {LINES_PER_BLOCK} + index + 1 AS line_no", "line"
        )
        .where("line_no > 1 AND trim(line) != ''")
    )


def with_text_fields(lines: DataFrame, positions: str | None = None) -> DataFrame:
    """Split ``line`` into the ``fields`` array and extract the six sales fields as strings.

    ``positions`` names an array column holding each field's 0-based index. By default the first six are used.
    """
    field_indices = {
        name: f"{positions}[{index}]" if positions else index
        for index, name in enumerate(LINE_FIELDS)
    }
    return lines.withColumn("fields", split_fields(F.col("line"))).withColumns(
        {
            name: field_text(f"get(fields, {field_index})")
            for name, field_index in field_indices.items()
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` by position and add the six typed sales fields."""
    # The CSV parser has a fixed column limit, so drop the extra fields from long lines before parsing.
    truncated_line = leading_fields("line", len(LINE_FIELDS))
    line = F.when(F.octet_length("line") < _MAX_FIELDS, F.col("line")).otherwise(
        truncated_line
    )
    fields = F.from_csv(
        line, TEXT_SCHEMA, {**CSV_DIALECT, "maxColumns": str(_MAX_FIELDS)}
    )
    return parse_numbers(
        lines.withColumn("fields", fields).select(*lines.columns, "fields.*")
    )


def parse_files(files: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Parse each file's ``content`` into typed sales lines, retaining the ``keep`` columns."""
    return parse_lines(data_lines(files, keep)).select(*keep, *LINE_FIELDS)
