import pytest

from tests.support import (
    OrderLine,
    assert_same_rows,
    assert_same_table,
    rows,
    run_sql,
    make_sales_df,
    table,
    utc,
)
from tillroll.definitions import load_sql_definition
from tillroll.functions.dates import Grain
from tillroll.jobs import JOBS
from tillroll.operators import upsert
from tillroll.plans.warehouse.corrections import CorrectableSales
from tillroll.plans.warehouse.monthly_totals import MonthlyTotals
from tillroll.sources.tables import read_table

JANUARY_LINE = OrderLine("2021010107001000")
FEBRUARY_LINE = OrderLine("2021020107001000", input_file="/data/Shop-1-20210201-07.csv")


class SimulatedCrash(Exception):
    pass


def inject_overwrite_failure(monkeypatch, fail_on_call=1):
    """Crash an upsert mid-overwrite, with a partition's old rows deleted and its new rows partially written."""
    original_overwrite = upsert.replace_partitions
    calls = []

    def failing_overwrite(staged_df, *args):
        calls.append(args)
        if len(calls) < fail_on_call:
            return original_overwrite(staged_df, *args)
        monkeypatch.undo()
        original_overwrite(staged_df.limit(1), *args)
        raise SimulatedCrash

    monkeypatch.setattr(upsert, "replace_partitions", failing_overwrite)


def test_merge_rejects_mismatched_partition_grain(spark, tmp_path):
    lines_df = table(spark, "order_lines", [JANUARY_LINE])
    CorrectableSales(spark, str(tmp_path), Grain.MONTH).start_with(lines_df)
    with pytest.raises(ValueError, match="layout MONTH"):
        CorrectableSales(spark, str(tmp_path), Grain.DAY).merge(lines_df)


def test_resent_file_replaces_lines_across_months_without_rewriting_other_partitions(
    spark, tmp_path
):
    sales_table = CorrectableSales(spark, str(tmp_path), Grain.MONTH)
    sales_table.start_with(
        table(
            spark,
            "order_lines",
            [
                JANUARY_LINE,
                JANUARY_LINE._replace(order_id="2021060107001000"),
                FEBRUARY_LINE,
            ],
        )
    )
    february_files = set((tmp_path / "file_period=202102").iterdir())
    corrected = JANUARY_LINE._replace(amount=7, arrived_at=utc("2020-12-31"))
    superseded = JANUARY_LINE._replace(amount=6, arrived_at=utc("2020-12-30"))
    sales_table.merge(table(spark, "resent_lines", [corrected, corrected, superseded]))
    assert_same_rows(
        sales_table.read(),
        rows(table(spark, "order_lines", [corrected, corrected, FEBRUARY_LINE])),
    )
    assert set((tmp_path / "file_period=202102").iterdir()) == february_files


def test_merge_recovers_from_crash_and_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    sales_table = CorrectableSales(spark, str(tmp_path), Grain.MONTH)
    resent_df = read_table(spark, awkward, "resent_lines")
    sales_table.start_with(read_table(spark, awkward, "order_lines"))
    inject_overwrite_failure(monkeypatch)
    with pytest.raises(SimulatedCrash):
        sales_table.merge(resent_df)
    for _ in range(2):
        sales_table.merge(resent_df)
        assert_same_table(
            sales_table.read().toArrow(),
            run_sql(load_sql_definition("merge_resent_files"), awkward),
        )


def test_apply_load_is_idempotent_per_load_id(spark, tmp_path):
    summary = MonthlyTotals(spark, str(tmp_path / "summary"))
    for load_id in ("monday/1", "tuesday", "monday/1", "tuesday"):
        summary.apply_load(
            make_sales_df(spark, [JANUARY_LINE, FEBRUARY_LINE._replace(amount=None)]),
            load_id,
        )
    totals_df = summary.read().select(
        "order_ym", "n_lines", "total_amount", "total_revenue"
    )
    assert_same_rows(totals_df, [("202101", 2, 2, 200.0), ("202102", 2, None, None)])


@pytest.mark.parametrize(
    "name", ["deduplicate_lines", "order_totals", "product_name_history"]
)
def test_derived_table_overwrites_existing_output(spark, awkward, tmp_path, name):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    result_df = JOBS[name](spark, awkward, output=str(tmp_path / "table"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table"), mergeSchema=True), rows(result_df)
    )
