"""A small dataset of the edge cases the schemas allow. All data is synthetic, including the malformed records."""

from __future__ import annotations

import random
from itertools import count

from tallydock.schema import (
    ACCOUNTS,
    CATEGORIES,
    IMPORTED_TABLES,
    LINE_ID,
    LINE_ITEMS,
    PRODUCTS,
    SUPPLIER_LOOKUP,
)
from tests.support import build_landing_rows

PRODUCT_IDS = [
    None,
    "",
    "p-1",
    "P-1 ",
    "é",
    "é",
    "🔧",
    "Ａ",
    *(f"P-{n}" for n in range(14)),
]
SUPPLIER_NAMES = [
    None,
    "",
    "acme",
    "Acme",
    "Acme ",
    "🔧",
    "Ａ",
    *(f"Supplier {n}" for n in range(12)),
]
CATEGORY_NAMES = [
    None,
    "Retail",
    "Retail",
    "retail",
    "Retail ",
    "Home",
    "Garden",
    "Loop A",
    "Loop B",
    "Unlisted",
]
DESCRIPTIONS = [
    None,
    "",
    "   ",
    "\t",
    "small ring small Box",
    "Error: size missing",
    'a "quoted", comma\nand a line break',
    "windows\r\nline end",
    "100%s {description} ${env:HOME} back\\slash\\",
    "café café CAFÉ 🔧 Ａ İ.",
    "long " * 500,
    "123456789012345",
    ". .. ,",
]
TIMES = [
    None,
    "1969-12-31T23:59:59",
    "2024-01-31T23:59:59",
    "2024-02-01T00:00:00",
    "2024-03-10T07:30:00",
    "2024-07-04T23:59:59",
    "2024-07-05T00:00:00",
    "2024-10-02T23:59:59",
    "2024-10-03T00:00:00",
    "2024-11-03T05:30:00",
    "2024-11-30T00:00:00",
    "2024-12-01T00:00:00",
    "2024-12-01T00:00:01",
    "2025-01-01T00:00:00",
]
TOTALS = [
    None,
    "0.00",
    "9.00",
    "10.00",
    "10.00",
    "-10.00",
    "0.01",
    "123.45",
    "9999999999999999.99",
]
ACCOUNT_IDS = [None, -1, *range(14)]
SKUS = [None, -7, *range(10)]

MALFORMED_CSV_LINES = [
    "",
    "too,few",
    "X,P-1,1,1.00,T,1,,,one too many",
    'X,P"1,1,1.00,T,1,,',
    'X,"P-1"x,1,1.00,T,1,,',
    'X,"P-1" ,1,1.00,T,1,,',
    'X,"P-1,1,1.00,T,1,,',
    "X,P-1,2.5,oops,T,1,,",
    "X,P-1,+1,1.00,T,1,,",
    "X,P-1, 1,1.00,T,1,,",
    "X,P-1,9223372036854775808,1.00,T,1,,",
    "X,P-1,١,1.00,T,1,,",
    'X,P-1,"1\n",1.00,T,1,,',
    "X,P-1,1,1.005,T,1,,",
    "X,P-1,1,1.,T,1,,",
    "X,P-1,1,.5,T,1,,",
    "X,P-1,1,1e3,T,1,,",
    "X,P-1,1,10000000000000000,T,1,,",
    "X,P-1,1,1.00,T,1,2025-02-30T00:00:00Z,",
    "X,P-1,1,1.00,T,1,,2025-01-01T24:00:00Z",
    "X,P-1,1,1.00,T,1,2025-01-01 00:00:00,",
]
EDGE_CASE_CSV_LINES = [
    'Y1,"P-1","-007","1.500","","",,',
    "Y2,P-1,-9223372036854775808,-0,T,1,,",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table from small value pools, so ties, duplicates, cycles and nulls are common."""
    rng = random.Random(seed)
    tags = [None, [], [None], ["Ring"], ["Ring", "Ring", None], ["Long", "Box"]]
    labels = [(n - 10, rng.choice(DESCRIPTIONS), rng.choice(tags)) for n in range(60)]
    return (
        _generate_sales_tables(rng, 400)
        | build_landing_rows(generate_edge_case_files(rng))
        | {"tag_label": labels}
    )


def generate_edge_case_files(rng: random.Random) -> dict[str, list[str]]:
    """Generate landing zone files: valid drops, each kind of invalid drop, and unrecognized files."""
    files = {}
    for drop_date in (
        "2025-01-15",
        "2025-02-12",
        "2025-01-22",
        "2025-01-29",
        "2025-02-19",
        "2025-02-05",
    ):
        for table, rows in _generate_sales_tables(rng, 60).items():
            header = list(IMPORTED_TABLES[table])
            records = [dict(zip(header, row, strict=True)) for row in rows]
            if table == LINE_ITEMS and drop_date in ("2025-01-15", "2025-02-12"):
                id_counter = count()
                records = [
                    row | {LINE_ID: f"L-{next(id_counter)}"}
                    for row in records
                    if row["line_total"]
                ]
            if drop_date >= "2025-02":
                rng.shuffle(header)
            if drop_date == "2025-02-12":
                header += ["odd.name `here`", "reason"]
            if drop_date in ("2025-02-05", "2025-02-19") and table == PRODUCTS:
                header.remove("product_name")
            lines = [
                ",".join(_format_csv_field(rng, name, row.get(name)) for name in header)
                for row in records
            ]
            files[f"sales-{drop_date}-{table}.csv"] = [",".join(header), *lines]
    files["sales-2025-01-29-transaction_line_item.csv"] += [
        *MALFORMED_CSV_LINES,
        *MALFORMED_CSV_LINES[:2],
        *EDGE_CASE_CSV_LINES,
    ]
    files["sales-2025-01-29-product_data.csv"].append("P-1,Lamp,Home,K-1,,,on request")
    return files | {
        "sales-2025-02-26-transaction_line_item.csv": [],
        "sales-2025-02-26-product_data.csv": [",".join(IMPORTED_TABLES[PRODUCTS])],
        "sales-2025-02-26-account.csv": ["account_id", "1,2"],
        "sales-2025-99-99-product_data.csv": [
            "customer_product_id",
            "P-1",
            "",
            "customer_product_id",
        ],
        "sales-2025-02-12-new [table] *.csv.csv": [
            "a b,account_id",
            "x,1",
            ",",
            "a b,2",
        ],
        "sales-2025-02-12-empty.csv": ["only,header"],
        "old-sales-2025-02-12-account.csv.bak": ["account_id", "1"],
        "sales-2025-02-12-.csv": ["a", "1,2"],
        "sales-2025-02-12-account.CSV": [],
        "sales-٢025-02-12-account.csv": ["a", "1"],
    }


def _generate_sales_tables(
    rng: random.Random, num_line_items: int
) -> dict[str, list[tuple]]:
    def generate_rows(num_rows: int, *value_pools: list) -> list[tuple]:
        sampled_rows = [tuple(map(rng.choice, value_pools)) for _ in range(num_rows)]
        return sampled_rows + sampled_rows[: num_rows // 8]

    line_ids = [None, None, "", "l-1", *(f"L-{n}" for n in range(num_line_items // 2))]
    order_ids = [None, *(f"T-{n}" for n in range(num_line_items // 20))]
    supplier_ids = [None] * 30 + [f"S-{n}" for n in range(25)]
    costs = [None, "0.0000", "7.5000", "0.0001"]
    quantities = [None, 0, 1, 1, 2, -1, 10**12]
    product_names = [None, "Lamp", "lamp"]
    known_categories = CATEGORY_NAMES[:-1]
    return {
        LINE_ITEMS: generate_rows(
            num_line_items,
            line_ids,
            PRODUCT_IDS,
            quantities,
            TOTALS,
            order_ids,
            ACCOUNT_IDS,
            TIMES,
            TIMES,
        ),
        PRODUCTS: generate_rows(
            40,
            PRODUCT_IDS[:-2],
            product_names,
            CATEGORY_NAMES,
            SKUS,
            DESCRIPTIONS,
            [None, "S-1"],
            costs,
        ),
        SUPPLIER_LOOKUP: generate_rows(40, SKUS[:-2], SUPPLIER_NAMES, supplier_ids),
        ACCOUNTS: generate_rows(
            14,
            ACCOUNT_IDS[:-2],
            [None, "a", "B"],
            [None, "Small"],
            [None],
            [None] * 4 + ACCOUNT_IDS,
        ),
        CATEGORIES: [
            ("Loop A", "Loop B"),
            ("Loop B", "Loop A"),
            *generate_rows(7, known_categories, [*known_categories, "Top"]),
        ],
    }


def _format_csv_field(rng: random.Random, column: str, value: object) -> str:
    text = (
        "" if value is None else f"{value}Z" if column.endswith("_at") else str(value)
    )
    needs_quotes = any(character in text for character in ',"\r\n')
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.1
        else text
    )
