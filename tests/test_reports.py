import csv
import json

import pytest

from tests.awkward_tables import CALLS
from tests.samples import CLEAN_FILES, DIRTY_FILES
from tests.support import assert_same_rows, csv_text, rows, table, write_files
from tillroll.plans.reports.calls import InvalidCallError, validate_calls, parse_call
from tillroll.plans.reports.job import run_report, save_report
from tillroll.sources.csv_folder import load_sales

NAME_WITH_CSV_SPECIAL_CHARS = 'Pie "XL", hot'


@pytest.fixture
def clean(spark, tmp_path):
    return load_sales(spark, write_files(tmp_path / "clean", CLEAN_FILES))


@pytest.fixture
def dirty(spark, tmp_path):
    return load_sales(spark, write_files(tmp_path / "dirty", DIRTY_FILES))


@pytest.fixture(params=["catalog", "derby"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_csv_rows(folder):
    (path,) = folder.glob("*.csv")
    return list(csv.reader(path.read_text("utf-8").splitlines()))


def test_parse_call_and_validate_calls_apply_same_rules(spark):
    def get_parse_result(args):
        try:
            call = parse_call(args)
        except InvalidCallError as error:
            return error.outcome, None, None, None, None
        return "ok", call.mode, call.k, call.period, call.output_folder

    validated_df = validate_calls(table(spark, "report_calls", enumerate(CALLS)))
    assert_same_rows(
        validated_df,
        [(call_id, *get_parse_result(args)) for call_id, args in enumerate(CALLS)],
    )


@pytest.mark.parametrize(
    ("args", "folder", "header", "first_row"),
    [
        (
            ["a", "010"],
            "top_k_products_010",
            "ProductID,ProductName,TotalAmount",
            "6,Nut,4",
        ),
        (
            ["a", "999999999"],
            "top_k_products_999999999",
            "ProductID,ProductName,TotalAmount",
            "6,Nut,4",
        ),
        (
            ["b", "5", "2021-04"],
            "top_k_products_month_202104",
            "ProductID,ProductName,TotalAmount",
            "5,Egg,1",
        ),
        (
            ["c", "2021"],
            "revenue_per_product_2021",
            "ProductID,ProductName,TotalRevenue",
            "3,Pie,200.0",
        ),
        (["d", "2021-03"], "revenue_per_shop_202103", "ShopID,TotalRevenue", "3,200.0"),
    ],
)
def test_run_report_overwrites_output_with_single_sorted_file(
    spark, dirty, tmp_path, no_shortcuts, args, folder, header, first_row
):
    write_files(
        tmp_path / "results" / folder, {"stale.csv": "left from an earlier run"}
    )
    call = parse_call(args)
    saved_df = run_report(
        spark, call, str(tmp_path / "dirty"), str(tmp_path / "results")
    )
    expected = rows(call.report(dirty))
    csv_rows = read_csv_rows(tmp_path / "results" / folder)
    assert csv_rows[:2] == [header.split(","), first_row.split(",")]
    assert csv_rows[1:] == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]
    assert rows(saved_df) == expected


def test_run_report_prints_twenty_rows_without_truncation(spark, tmp_path, capsys):
    lines = [f"2021010107001000,{i},{'long name ' * 9}{i},{i},1,0" for i in range(30)]
    run_report(
        spark,
        parse_call(["a", "25"]),
        write_files(tmp_path, {"a.csv": csv_text(*lines)}),
        str(tmp_path / "out"),
    )
    assert capsys.readouterr().out.count("long name " * 9) == 20


def test_run_report_prevents_path_traversal_via_period(spark, tmp_path):
    input_dir = write_files(tmp_path / "data", CLEAN_FILES)
    run_report(
        spark, parse_call(["c", "/../../data"]), input_dir, str(tmp_path / "results")
    )
    (report_dir,) = (tmp_path / "results").iterdir()
    assert read_csv_rows(report_dir) == [["ProductID", "ProductName", "TotalRevenue"]]
    assert {path.name for path in (tmp_path / "data").iterdir()} == set(CLEAN_FILES)


def test_save_report_can_write_multiple_sorted_files(spark, tmp_path, no_shortcuts):
    save_report(
        spark.range(100).selectExpr("id", "id AS total"),
        str(tmp_path),
        single_file=False,
    )
    parts = [
        path.read_text().splitlines()[1:] for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert len(parts) > 1
    assert [line for part in parts for line in part] == [
        f"{n},{n}" for n in reversed(range(100))
    ]
