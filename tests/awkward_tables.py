"""Generate small edge-case tables with many nulls, ties, duplicates, boundary values and hot keys.

All data, including the malformed IDs, names and CSV content, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import HEADER, OrderLine, utc, write_tables

NAN, INFINITY = float("nan"), float("inf")

PRODUCT_NAMES = [
    "Tea",
    "Cà phê",
    "Bun",
    "Pie",
    "Jam",
    "Egg",
    "Nut",
    "Soup",
    "Roll",
    "Cake",
    "Rice",
    "Ice",
]
EDGE_CASE_PRODUCT_NAMES = [
    None,
    "",
    " ",
    "TEA",
    " Tea",
    "Ca\u0300  phe\u0302 ",
    'Pie "XL", hot',
    "a\\b",
    "\U0001f375",
    "\uff5e",
    "#1",
]
EDGE_CASE_ORDER_IDS = [
    *(
        None,
        "",
        "VOID",
        "2021",
        "20210",
        "202101",
        "2021010",
        "202101010",
        "2.02101E+15",
        " 2021010107001000",
    ),
    *(
        "2021022907001000",
        "2020022907001000",
        "2021130107001000",
        "2021010124001000",
        "0000010107001000",
    ),
    *(
        "20210101071234002",
        "2021010107123456789001",
        "20210101071234567890001",
        "2021010107001000 ",
        "a/b=c%:1",
    ),
    *(
        "20210101070001003",
        "２０２１010107001000",
        "1900022907001000",
        "2000022923001999",
        "2010010100001000",
    ),
    *("{a}[*]", "NULL", "..", "2021\\1"),
]
EDGE_CASE_PATHS = [
    *(
        "/data/till_1.csv",
        "/data/shop-1-20210101-07.csv",
        "/data/Shop-001-20210101-7.csv",
        "/data/Shop-x-Shop-2-a.csv",
    ),
    *(
        "/data/Shop-99999999999999999999-20210101-07.csv",
        "/data/Shop-1-20210101-07-copy.csv",
    ),
]
EDGE_CASE_FILE_NAMES = [
    *(
        "Shop-1-20210101.csv",
        "Shop--20210101-07.csv",
        "Shop-x-20210101-07.csv",
        "Shop-1-20210230-07.csv",
    ),
    *(
        "Shop-1-20210101-24.csv",
        "Shop-2-20210101-7.csv",
        "Shop-002-20210101-07-copy.csv",
        "Shop-1-2021011-07.csv",
    ),
    *(
        "Shop-1234567890-20210101-07.csv",
        "Shop-3.csv-20210101-07.csv.csv",
        "Shop-1-20210101-07 (1).csv",
    ),
    *(
        "Shop-1-20210101-007.csv",
        "Shop-1-00000101-07.csv",
        "Shop-1-20210101-07.CSV",
        "Shop-1-20210101-07.csv.tmp",
    ),
    *(
        "shop-1-20210101-07.csv",
        "Shop-4-20210101-08-[a]+%41é.csv",
        "Shop-1-.csv",
        "Shop-1.csv",
        "notes.txt",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "2.7",
        "-2.7",
        " 2 ",
        "+3",
        "12.0",
        "1e2",
        "1E-2",
        ".5",
        "5.",
        "-0",
        "007",
        "101",
        '"4"',
        '""',
    ),
    *(
        "NaN",
        "Infinity",
        "1e999",
        "two",
        "12d",
        "0x10",
        "1_0",
        "5%",
        '"31,500"',
        "1 2",
        "٣",
        "-",
        ".",
    ),
    *(
        "2147483647",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "9223372036854775808",
    ),
]
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    HEADER,
    "junk",
    "#note",
    ",,,,,",
    ",",
    "2021010107001000,1,Tea",
    "1,2,3,4,5,6,7,8",
]
DRIFTED_HEADERS = [
    *(
        HEADER,
        HEADER.lower(),
        f"TillNo,{HEADER},Note",
        f"{HEADER},Price",
        HEADER.replace(",", " , "),
    ),
    *(
        "Discount,Price,Amount,ProductName,ProductID,OrderID",
        HEADER.replace("Amount", "Qty"),
        "OrderID,Price",
    ),
    '"OrderID","ProductID","Note, long",,ProductName,Amount,Price,Discount',
]
CALLS = [
    *(
        ["a", "3"],
        ["a", "3"],
        ["a", "0"],
        ["a", "007"],
        ["a", "999999999"],
        ["a", "1000000000"],
        ["a", "-1"],
    ),
    *(
        ["a", " 3"],
        ["a", "3\n"],
        ["a", "٣"],
        ["a", ""],
        ["a", None],
        [None, "3"],
        ["A", "3"],
        ["a"],
        [],
        ["e", "1"],
    ),
    *(
        ["b", "2", "2021-01"],
        ["b", "2", "20-21-02"],
        ["b", "x", "2021-1"],
        ["b", "2", "2021-1"],
        ["b", "2", "2021-13"],
    ),
    *(
        ["c", "2021"],
        ["c", "21"],
        ["c", ""],
        ["c", "VOID"],
        ["c", "202101"],
        ["c", "2021", "1"],
        ["b", "2", "2.0210"],
    ),
    *(
        ["d", "202101"],
        ["d", "spring"],
        ["d", "2021/01"],
        ["d", " 20210"],
        ["d", "\U0001f375" * 6],
    ),
]

FIRST_HOUR = utc("2020-12-20 00:00")


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    lines = _generate_order_lines(rng)
    shop_files = _generate_files(rng, 30, [HEADER])
    return write_tables(
        output_dir,
        order_lines=lines,
        resent_lines=_generate_resent_lines(rng, lines),
        shop_files=shop_files + _generate_duplicate_files(rng, shop_files),
        drifted_files=_generate_files(rng, 30, DRIFTED_HEADERS),
        file_deliveries=_generate_deliveries(rng, shop_files),
        archive_listing=_generate_archive_listing(rng, lines),
        menu_products=[
            (product_id, PRODUCT_NAMES[product_id - 1], 90.0, 120.0)
            for product_id in range(1, 11)
        ]
        + [(99, "Tea", 1.0, 2.0)],
        report_calls=list(enumerate(CALLS)),
    )


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _file_name(shop_id: int, hour: datetime) -> str:
    return f"Shop-{shop_id}-{hour:%Y%m%d-%H}.csv"


def _generate_order_lines(rng: random.Random) -> list[OrderLine]:
    lines = []
    for _ in range(1200):
        shop_id = rng.choice([1, 1, 1, 2, 2, 3, 4, 10, 1234])
        day_offset = rng.choice([rng.randrange(75), rng.randrange(330, 408)])
        hour = FIRST_HOUR + timedelta(
            days=day_offset, hours=rng.choice([0, 7, 23, shop_id % 24])
        )
        order_id = _maybe_edge_case(
            rng,
            f"{hour:%Y%m%d%H}{shop_id:03d}{rng.randrange(6):03d}",
            EDGE_CASE_ORDER_IDS,
            0.1,
        )
        path = _maybe_edge_case(
            rng, f"/data/{_file_name(shop_id, hour)}", EDGE_CASE_PATHS
        )
        arrived_at = hour + timedelta(
            seconds=rng.choice([1800, 3600, 3900, 7200, 7200.000001, 3_000_000])
        )
        for product_id in rng.choices(
            range(1, 13), weights=range(12, 0, -1), k=rng.randint(1, 4)
        ):
            line = OrderLine(
                order_id,
                _maybe_edge_case(rng, product_id, [None, product_id + 100, -1, 2**40]),
                _maybe_edge_case(
                    rng,
                    PRODUCT_NAMES[product_id - 1],
                    EDGE_CASE_PRODUCT_NAMES if product_id < 4 else [None],
                ),
                _maybe_edge_case(rng, rng.randint(1, 3), [None, 0, -1, -3, 40], 0.12),
                _maybe_edge_case(
                    rng,
                    rng.choice([90.0, 100.0, 110.25, 120.0]),
                    [None, NAN, INFINITY, 0.0, -8.0, 1e6],
                    0.12,
                ),
                _maybe_edge_case(
                    rng,
                    rng.choice([0.0, 0.0, 12.5, 25.0]),
                    [None, NAN, -INFINITY, -25.0, 100.0, 150.0],
                    0.12,
                ),
                path,
                arrived_at,
            )
            lines += [line] * _maybe_edge_case(rng, 1, [2, 3])
    duplicate_lines = [
        line._replace(input_file=rng.choice(EDGE_CASE_PATHS))
        for line in rng.sample(lines, 100)
    ]
    hot_key_lines = [OrderLine()] * (len(lines) // 2)
    return lines + duplicate_lines + hot_key_lines


def _generate_resent_lines(
    rng: random.Random, lines: list[OrderLine]
) -> list[OrderLine]:
    resent_lines = [OrderLine(input_file="/data/Shop-77-20190101-07.csv")]
    for path in (
        rng.sample(sorted({line.input_file for line in lines}), 60)
        + EDGE_CASE_PATHS[:2]
    ):
        original_lines = [line for line in lines if line.input_file == path]
        for day_offset in rng.sample([-30, 1, 200], rng.randint(1, 3)):
            revised_lines = [
                _maybe_edge_case(
                    rng, line, [line._replace(amount=9), line._replace(price=None)], 0.2
                )
                for line in original_lines
            ]
            revised_lines = revised_lines[rng.randrange(2) :] + rng.sample(
                lines, rng.randrange(2)
            )
            arrived_at = original_lines[0].arrived_at + timedelta(days=day_offset)
            resent_lines += [
                line._replace(input_file=path, arrived_at=arrived_at)
                for line in revised_lines
            ]
    return resent_lines


def _generate_csv_content(rng: random.Random, header: str) -> str:
    lines = [header]
    for _ in range(rng.choice([0, 1, 5, 40])):
        product_id = rng.randint(1, 12)
        name = (
            _maybe_edge_case(
                rng, PRODUCT_NAMES[product_id - 1], EDGE_CASE_PRODUCT_NAMES, 0.2
            )
            or ""
        )
        values = {
            "orderid": _maybe_edge_case(
                rng, f"2021{rng.randint(1, 2):02d}0107001000", EDGE_CASE_ORDER_IDS, 0.15
            )
            or "",
            "productid": _maybe_edge_case(
                rng, str(product_id), EDGE_CASE_NUMBERS, 0.15
            ),
            "productname": (
                '"' + name.replace('"', '""') + '"'
                if "," in name or rng.random() < 0.1
                else name
            ),
            "amount": _maybe_edge_case(
                rng, str(rng.randint(1, 3)), EDGE_CASE_NUMBERS, 0.15
            ),
            "price": _maybe_edge_case(rng, "100", EDGE_CASE_NUMBERS[:-6], 0.15),
            "discount": _maybe_edge_case(rng, "25", EDGE_CASE_NUMBERS[:-6], 0.15),
        }
        if "214748364" in values["amount"]:
            # Use a tiny price: at full price, the extreme amounts would cancel and rounding error would dominate the sum.
            values["price"] = "1e-6"
        columns = header.replace("Note, long", "Note").lower().split(",")
        line = ",".join(values.get(column.strip(' "'), "7") for column in columns)
        lines.append(_maybe_edge_case(rng, line, EDGE_CASE_CSV_LINES, 0.1))
    line_ending = rng.choice(["\r\n", "\n"])
    content = (
        rng.choice(["", "", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice([line_ending, line_ending, ""])
    )
    return _maybe_edge_case(rng, content, ["", "\ufeff", header[:10]])


def _generate_files(rng: random.Random, count: int, headers: list[str]) -> list[tuple]:
    file_names = [
        _file_name(i % 3 + 5, FIRST_HOUR + timedelta(days=i)) for i in range(count)
    ] + EDGE_CASE_FILE_NAMES
    return [
        (
            name,
            FIRST_HOUR + timedelta(days=rng.randrange(3)),
            _generate_csv_content(rng, rng.choice(headers)),
        )
        for name in file_names
    ]


def _generate_duplicate_files(rng: random.Random, files: list[tuple]) -> list[tuple]:
    duplicates = []
    for i, (_, modified_at, content) in enumerate(rng.choices(files[:12], k=15)):
        header, *lines = content.splitlines() or [HEADER]
        lines = rng.sample(lines, len(lines)) + lines[: rng.choice([0, 0, 1])]
        duplicates.append(
            (
                f"copy{i}.csv",
                modified_at - timedelta(days=rng.randrange(2)),
                "\n".join([header, *lines]),
            )
        )
    return duplicates


def _generate_deliveries(
    rng: random.Random, existing_files: list[tuple]
) -> list[tuple]:
    files = rng.choices(
        _generate_files(rng, 40, [HEADER])
        + _generate_files(rng, 40, [HEADER])
        + existing_files,
        k=110,
    )
    return [
        (
            delivery_id,
            name,
            modified_at - timedelta(days=rng.randrange(90)),
            content,
            FIRST_HOUR + timedelta(rng.randrange(6)),
        )
        for delivery_id, (name, modified_at, content) in enumerate(files)
    ]


def _generate_archive_listing(
    rng: random.Random, lines: list[OrderLine]
) -> list[tuple]:
    hours = [FIRST_HOUR + timedelta(days=12, hours=i) for i in range(30)]
    hour_by_file = {
        _file_name(shop_id, hour): hour
        for shop_id in (1, 2, 3, 4, 10)
        for hour in hours
        if rng.random() < 0.8
    }
    loaded_files = [
        line.input_file.rpartition("/")[2]
        for line in lines
        if "-202101" in line.input_file
    ]
    hour_by_file |= dict.fromkeys(EDGE_CASE_FILE_NAMES + loaded_files[:40], hours[7])
    delays = [1800, 3599.999999, 3600, 3900, 7200, 7200.000001, 90_000]
    return [
        (
            name,
            rng.choice([0, 53, 54, 900]),
            hour + timedelta(seconds=rng.choice(delays)),
        )
        for name, hour in hour_by_file.items()
    ]
