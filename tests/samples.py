"""Sample shop files with manually calculated expected reports."""

from tests.support import csv_text

# Covers month and year boundaries, a ranking tie, a two-digit shop ID and fractional revenue.
CLEAN_FILES = {
    "Shop-1-20210101-07.csv": csv_text(
        "2021010107001000,101,Cà phê Đen,2,30000,0",
        "2021010107001000,103,Espresso,1,50000,10",
        "2021010107001001,105,Latte,3,48000,5",
    ),
    "Shop-2-20210131-23.csv": csv_text(
        "2021013123002000,101,Cà phê Đen,1,25000,15",
        "2021013123002000,103,Espresso,3,45000,0",
    ),
    "Shop-10-20210201-00.csv": csv_text(
        "2021020100010000,105,Latte,2,55000,0",
        "2021020100010000,139,Kẹo Dẻo,1,8001,5",
    ),
    "Shop-1-20220101-00.csv": csv_text("2022010100001000,101,Cà phê Đen,3,35000,10"),
}

CLEAN_RESULT_TABLES = {
    "top_k_products": [
        (101, "Cà phê Đen", 6),
        (105, "Latte", 5),
        (103, "Espresso", 4),
        (139, "Kẹo Dẻo", 1),
    ],
    "top_k_products_202101": [
        (103, "Espresso", 4),
        (101, "Cà phê Đen", 3),
        (105, "Latte", 3),
    ],
    "revenue_per_product_2021": [
        (105, "Latte", 246800.0),
        (103, "Espresso", 180000.0),
        (101, "Cà phê Đen", 81250.0),
        (139, "Kẹo Dẻo", 7600.95),
    ],
    "revenue_per_shop_202101": [("1", 241800.0), ("2", 156250.0)],
}

# Synthetic data quality issues: a missing discount, non-numeric and fractional amounts, a renamed and quoted product,
# a duplicate line, a return, an order ID from another month and shop, a zero-padded shop ID, and a file with no shop ID.
DIRTY_FILES = {
    "Shop-3-20210301-09.csv": csv_text(
        "2021030109003000,1,Tea,2,100,",
        "2021030109003001,2,Bun,abc,100,0",
        "2021030109003002,3,Pie,2.7,100,0",
        '2021030109003003,3,"Pie ""XL"", hot",1,100,50',
        '2021030109003003,3,"Pie ""XL"", hot",1,100,50',
        "2021030109003004,4,Jam,-1,100,0",
        "2021040109009000,5,Egg,1,100,150",
    ),
    "Shop-003-20210301-10.csv": csv_text("2021030110003000,6,Nut,1,10,0"),
    "misc.csv": csv_text("2021030111003000,6,Nut,3,10,0"),
    "empty.csv": "",
    "Shop-3-20210301-11.csv.tmp": csv_text("2021030111003001,6,Nut,99,10,0"),
}
