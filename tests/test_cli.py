import os
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

from tests.samples import CLEAN_FILES
from tests.support import HEADER, csv_text, write_files
from tillroll.cli import ingest, report, run, tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    for command in (ingest, report, run, tables):
        monkeypatch.setattr(command, "open_session", lambda _: spark)


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "files", CLEAN_FILES)


def launch(cwd, module, *args):
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-m", module, *map(str, args)]
    return subprocess.Popen(
        command,
        cwd=cwd,
        env=environment,
        stdout=subprocess.PIPE,
        stderr=subprocess.DEVNULL,
        text=True,
    )


@pytest.mark.parametrize(
    "args",
    [
        [],
        ["e", "4"],
        ["a"],
        ["a", "5", "2021"],
        ["a", "-1"],
        ["a", "ten"],
        ["d", "2021-1"],
    ],
)
def test_invalid_arguments_print_usage_and_fail(args, capsys):
    assert report.main(args) == 1
    assert "b K MONTH" in capsys.readouterr().out


def test_module_exits_with_status_1_on_invalid_arguments(tmp_path):
    with launch(tmp_path, "tillroll", "x") as process:
        assert "usage:" in process.stdout.read()
    assert process.returncode == 1


def test_report_is_printed_and_saved(folder, tmp_path, capsys):
    assert (
        report.main(
            ["--input", folder, "b", "2", "2021-01", "--results", str(tmp_path)]
        )
        == 0
    )
    (output_file,) = (tmp_path / "top_k_products_month_202101").glob("*.csv")
    assert (
        output_file.read_text("utf-8")
        == "ProductID,ProductName,TotalAmount\n103,Espresso,4\n101,Cà phê Đen,3\n"
    )
    assert "Cà phê Đen" in capsys.readouterr().out


def test_report_filters_input_files_by_glob(folder, tmp_path):
    report.main(
        [
            "a",
            "1",
            "--input",
            folder,
            "--results",
            str(tmp_path),
            "--names",
            "*-202102??-*.csv",
        ]
    )
    (output_file,) = (tmp_path / "top_k_products_1").glob("*.csv")
    assert output_file.read_text("utf-8").splitlines()[1:] == ["105,Latte,2"]


def test_report_resolves_columns_by_header_and_lists_rejected_files(
    spark, tmp_path, capsys
):
    files = {
        "Shop-1-a.csv": "discount, PRICE ,Note,Amount,ProductName,ProductID,OrderID\n10,100,x,3,Tea,1,2021010107001000",
        "Shop-2-b.csv": csv_text("2021010107002000,1,Tea,1,50,0"),
        "Shop-3-c.csv": "OrderID,ProductID,ProductName,Amount\n2021010107003000,1,Tea,99\n",
        "empty.csv": "",
    }
    input_dir = write_files(tmp_path / "drifted", files)
    results_dir = tmp_path / "results"
    assert (
        report.main(
            [
                "d",
                "2021-01",
                "--input",
                input_dir,
                "--results",
                str(results_dir),
                "--by-header",
            ]
        )
        == 0
    )
    (output_file,) = (results_dir / "revenue_per_shop_202101").glob("*.csv")
    assert output_file.read_text().splitlines() == [
        "ShopID,TotalRevenue",
        "1,270.0",
        "2,50.0",
    ]
    rejected_files = dict(
        spark.read.csv(str(results_dir / "refused_files"), header=True).collect()
    )
    assert rejected_files == {
        "Shop-3-c.csv": "Price Discount",
        "empty.csv": HEADER.replace(",", " "),
    }
    assert "Shop-3-c.csv" in capsys.readouterr().out
