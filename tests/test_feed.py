from datetime import datetime

from tests.support import (
    HEADER,
    OrderLine,
    assert_same_rows,
    csv_text,
    rows,
    table,
    utc,
)
from tillroll.functions.file_names import is_csv
from tillroll.plans.feed.export import export_shop_hours, read_rejected_lines
from tillroll.plans.feed.health import hourly_coverage, find_outages
from tillroll.plans.feed.layouts import (
    column_types,
    parse_lines_by_header,
    load_by_header_names,
    refused_files,
)
from tillroll.plans.feed.quarantine import load_with_quarantine
from tillroll.sources.csv_folder import load_sales
from tillroll.sources.files import data_lines
from tillroll.sources.sales import LINE_FIELDS
from tillroll.sources.tables import read_table


def make_shop_files_df(spark, contents):
    return table(
        spark,
        "shop_files",
        [(name, utc("2021-01-01"), text) for name, text in contents.items()],
    )


def make_archive_listing_df(spark, shop_hours):
    file_names = [f"Shop-{shop}-20210104-{hour}.csv" for shop, hour in shop_hours]
    return table(
        spark, "archive_listing", [(name, 53, utc("2021-01-05")) for name in file_names]
    )


def datetime_at_hour(hour):
    return datetime(2021, 1, 4, hour)


def test_duplicate_shop_file_does_not_mask_missing_shop(spark):
    listing_df = make_archive_listing_df(
        spark, [(1, "06"), (2, "06"), (1, "07"), ("001", "7")]
    )
    assert_same_rows(
        hourly_coverage(listing_df),
        [(datetime_at_hour(6), 2, 2, 0, True), (datetime_at_hour(7), 2, 1, 1, False)],
    )


def test_detects_outages_at_period_boundaries(spark):
    listing_df = make_archive_listing_df(
        spark, [(1, 0), (1, 1), (1, 9), (2, 4), (2, "04")]
    )
    assert_same_rows(
        find_outages(listing_df),
        [
            (1, datetime_at_hour(2), datetime_at_hour(8), 7),
            (2, datetime_at_hour(0), datetime_at_hour(3), 4),
            (2, datetime_at_hour(5), datetime_at_hour(9), 5),
        ],
    )


def test_infers_narrowest_compatible_column_type(spark):
    files_df = make_shop_files_df(
        spark,
        {
            "a.csv": "\ufeff A ,B,C,D,E\n1,1,1,1\n\n -2 ,2147483648,NaN,x,,extra\n",
            "empty.csv": "",
        },
    )
    expected = [
        ("A", 2, "int"),
        ("B", 2, "bigint"),
        ("C", 2, "double"),
        ("D", 2, "string"),
        ("E", 0, "string"),
    ]
    assert_same_rows(
        column_types(files_df),
        [("a.csv", position, *column) for position, column in enumerate(expected, 1)],
    )


def test_resolves_columns_by_name_and_rejects_files_with_missing_columns(spark):
    files_df = make_shop_files_df(
        spark,
        {
            "moved.csv": "TILL, price ,discount,amount,productname,productid,orderid,price\n9,10,50,3,Tea,1,007,99\n",
            "short.csv": "OrderID,ProductID,ProductName,Qty,Price\n1,1,Tea,1,1\n",
            "empty.csv": "",
        },
    )
    assert rows(parse_lines_by_header(files_df)) == [
        ("moved.csv", "007", 1, "Tea", 3, 10.0, 50.0, 15.0)
    ]
    assert_same_rows(
        refused_files(files_df),
        [("short.csv", ["Amount", "Discount"]), ("empty.csv", HEADER.split(","))],
    )


def test_load_by_header_records_rejected_files(spark, awkward, tmp_path):
    loaded_df = load_by_header_names(spark, awkward, output=str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path))
    assert not rejected_df.isEmpty()
    assert loaded_df.join(rejected_df, "file_name").isEmpty()


def test_every_line_is_either_clean_or_quarantined(spark, awkward, tmp_path):
    files_df = read_table(spark, awkward, "shop_files")
    clean_df, quarantine_df = (
        df.select("file_name", "line_no")
        for df in load_with_quarantine(files_df, str(tmp_path))
    )
    assert_same_rows(
        clean_df.union(quarantine_df),
        rows(data_lines(files_df.where(is_csv())).drop("line")),
    )


def test_load_overwrites_clean_and_quarantine_tables(spark, tmp_path):
    first_load = load_with_quarantine(
        make_shop_files_df(
            spark, {"a.csv": csv_text("", "2021010107001000,1,Tea,1.5,1,0")}
        ),
        str(tmp_path),
    )
    assert rows(first_load.quarantine) == [
        ("a.csv", 3, "amount", "2021010107001000,1,Tea,1.5,1,0")
    ]
    second_load = load_with_quarantine(
        make_shop_files_df(
            spark, {"a.csv": csv_text("2021010107001000,12.0,Tea,-1,0,100")}
        ),
        str(tmp_path),
    )
    assert_same_rows(
        second_load.clean, [("a.csv", 2, "2021010107001000", 12, "Tea", -1, 0.0, 100.0)]
    )
    assert second_load.quarantine.isEmpty()


def test_export_writes_one_file_per_shop_hour_and_round_trips(
    spark, tmp_path, no_shortcuts
):
    export_shop_hours(
        table(spark, "order_lines", [OrderLine("2019010100001000"), OrderLine("old")]),
        str(tmp_path),
    )
    valid_lines = [
        *[OrderLine("2021010107007000", 1, ' Pie "XL", hot ', -1, 0.1, None)] * 20,
        OrderLine("20210101070007001", None, "Ca\u0300 phe\u0302", None, 1e21, 12.5),
        OrderLine("20210101081234000", 2, None),
    ]
    export_shop_hours(
        table(
            spark, "order_lines", [*valid_lines, OrderLine("VOID"), OrderLine(None)]
        ).repartition(5),
        str(tmp_path),
    )

    files = sorted(tmp_path.glob("*.csv"))
    assert [path.name for path in files] == [
        "Shop-1234-20210101-08.csv",
        "Shop-7-20210101-07.csv",
    ]
    assert (
        files[0].read_bytes() == csv_text("20210101081234000,2,,1,100.0,0.0").encode()
    )
    assert '" Pie ""XL"", hot "' in files[1].read_text("utf-8")
    assert_same_rows(
        read_rejected_lines(spark, str(tmp_path)).select("order_id"),
        [("VOID",), (None,)],
    )
    loaded_df = load_sales(spark, str(tmp_path)).select(*LINE_FIELDS, "shop_id")
    assert_same_rows(
        loaded_df,
        [(*line[:6], line.order_id[10:-3].lstrip("0")) for line in valid_lines],
    )
