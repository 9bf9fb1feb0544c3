from datetime import date

import pytest
from tests.support import assert_same_rows, csv_text, rows, table, utc, write_files
from tillroll.functions.file_names import is_csv
from tillroll.plans.feed.loading import restore_shop_folder
from tillroll.sources.csv_folder import load_sales, read_with_inferred_schema
from tillroll.sources.files import LARGE_FILE_BYTES, data_lines, parse_files
from tillroll.sources.foreign_orders import to_sales_lines
from tillroll.sources.sales import LINE_FIELDS
from tillroll.sources.tables import read_table


def test_load_sales_casts_fields_and_adds_source_file_metadata(spark, tmp_path):
    file_name = "Shop-007-20210101-07 (1).csv"
    folder = write_files(
        tmp_path / "Shop-9-old",
        {file_name: csv_text('2021020100010000,12.0," a, ""b""", 2 ,2.5e2,10,x')},
    )
    assert load_sales(spark, folder).first().asDict() == {
        "order_id": "2021020100010000",
        "product_id": 12,
        "product_name": ' a, "b"',
        "amount": 2,
        "price": 250.0,
        "discount": 10.0,
        "input_file": f"file:{folder}/{file_name}",
        "file_name": file_name,
        "order_ym": "202102",
        "order_year": "2021",
        "shop_id": "007",
        "revenue": 450.0,
    }


def test_nested_load_extracts_shop_id_from_folder_name(spark, tmp_path):
    write_files(
        tmp_path / "Shop-9-archive",
        {"monday.csv": csv_text("2021010107001000,1,Tea,1,1,0")},
    )
    assert load_sales(spark, str(tmp_path)).isEmpty()
    assert rows(
        load_sales(spark, str(tmp_path), nested=True).select("shop_id", "file_name")
    ) == [("9", "monday.csv")]


def test_csv_folder_and_file_contents_table_yield_same_rows(spark, awkward):
    table_df = parse_files(read_table(spark, awkward, "shop_files").where(is_csv()))
    folder_df = load_sales(spark, restore_shop_folder(spark, awkward)).select(
        "file_name", *LINE_FIELDS
    )
    assert_same_rows(folder_df, rows(table_df))


def test_small_and_large_files_are_parsed_identically(spark, awkward, tmp_path):
    lines = [
        row.line
        for row in data_lines(read_table(spark, awkward, "shop_files")).collect()
    ]
    padding = [" " * 1000] * (LARGE_FILE_BYTES // 1000)
    folder = write_files(
        tmp_path,
        {
            "small.csv": csv_text(*lines),
            "large.csv": "\ufeff" + csv_text(*lines, *padding),
        },
    )
    small_df, large_df = (
        load_sales(spark, folder)
        .where(f"file_name = '{size}.csv'")
        .select(*LINE_FIELDS)
        for size in ("small", "large")
    )
    assert small_df.count() == len(lines)
    assert_same_rows(large_df, rows(small_df))


def test_load_sales_handles_excessive_field_count(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": csv_text("1,2,Tea,3,4,5" + "," * 2_000_000)}
    )
    assert rows(load_sales(spark, folder).select(*LINE_FIELDS)) == [
        ("1", 2, "Tea", 3, 4.0, 5.0)
    ]


def test_schema_inference_preserves_order_ids_as_strings(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": csv_text("2021010107001000,1,Tea,2,100.5,0", "1.5,2,Bun,1,100,0")},
    )
    inferred_df = read_with_inferred_schema(spark, folder)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "string",
        "int",
        "string",
        "int",
        "double",
        "int",
    ]
    assert rows(inferred_df.select("OrderID")) == [("2021010107001000",), ("1.5",)]


def test_large_file_is_split_across_partitions_and_keeps_line_numbers(
    spark, no_shortcuts
):
    line_numbers = range(2, LARGE_FILE_BYTES // 30)
    content = csv_text(*(f"{n:040d}" if n % 7 else "" for n in line_numbers))
    lines_df = data_lines(
        table(spark, "shop_files", [("big.csv", utc("2021-01-01"), content)])
    )
    actual = rows(
        lines_df.selectExpr("line_no", "bigint(line)", "spark_partition_id()")
    )
    assert sorted((line_no, value) for line_no, value, _ in actual) == [
        (n, n) for n in line_numbers if n % 7
    ]
    assert len({partition_id for _, _, partition_id in actual}) > 3


def test_converts_external_orders_to_sales_lines(spark):
    items = [
        (1, 7, 2.9, 0.125),
        (1, 7, 2.9, 0.125),
        (2, 8, 3e9, float("nan")),
        (3, 7, 1.0, 0.0),
        (1, 9, 1.0, 0.0),
    ]
    orders = [(1, date(2021, 1, 2), 3, 1234, 5), (2, date(2021, 1, 2), 3, None, 5)]
    lines_df = to_sales_lines(
        spark.createDataFrame(
            items,
            "order_key bigint, product_id bigint, quantity double, discount_rate double",
        ),
        spark.createDataFrame(
            orders,
            "order_key bigint, order_day date, hour_of_day int, shop int, sequence_no int",
        ),
        spark.createDataFrame(
            [(7, "Tea", 9.5), (8, None, float("inf"))],
            "product_id long, product_name string, price double",
        ),
    )
    tea_row = ("20210102031234005", 7, "Tea", 2, 9.5, 13.0, "1234")
    assert_same_rows(
        lines_df, [tea_row, tea_row, (None, 8, None, None, None, None, None)]
    )
