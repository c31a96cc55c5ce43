"""A small file drop whose expected marts can be computed by hand.

Covers a quoted comma, null keys, an orphaned sale, an unsold product, a return, a SKU with two suppliers, and ties.
"""

from decimal import Decimal

from tallydock.functions.file_names import format_drop_file_name
from tallydock.schema import ACCOUNTS, CATEGORIES, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP

LINES = [
    "transaction_line_item_id,customer_product_id,order_quantity,line_total",
    "T-1,P-1,2,40.00",
    "T-2,P-1,3,60.00",
    "T-3,P-2,10,100.00",
    "T-4,P-3,,30.00",
    "T-5,P-4,1,7.00",
    "T-6,P-4,-1,-2.00",
    "T-7,P-9,1,999.00",
    "T-8,,1,5.00",
]
TABLE_LINES = {
    LINE_ITEMS: LINES,
    PRODUCTS: [
        "customer_product_id,product_name,category_name,sku,description,supplier_id,unit_cost",
        'P-1,Desk Lamp,Retail,101,"bright, ""warm"" lamp",S-1,12.5000',
        "P-2,Steel Bolt,Industrial,102,steel bolt,S-2,0.1250",
        "P-3,Cable,Retail,103,,S-3,3.0000",
        "P-4,Gasket,,,rubber gasket,S-1,1.0000",
        "P-5,Vase,Retail,105,glass vase,S-2,9.9900",
    ],
    SUPPLIER_LOOKUP: [
        "sku,supplier_name",
        "101,Alder",
        "101,Birch",
        "102,Cedar",
        "103,Cedar",
        "103,",
        ",Dogwood",
        "105,Elm",
    ],
    ACCOUNTS: ["account_id,account_name", "1,Corner Shop"],
    CATEGORIES: ["category_name,parent_category_name", "Retail,"],
}

PRODUCT_RANKING = [
    ("P-1", "Desk Lamp", 101, "Retail", 5, Decimal("100.00")),
    ("P-2", "Steel Bolt", 102, "Industrial", 10, Decimal("100.00")),
    ("P-3", "Cable", 103, "Retail", None, Decimal("30.00")),
    ("P-4", "Gasket", None, None, 0, Decimal("5.00")),
]
SUPPLIER_RANKING = [
    ("Cedar", Decimal("130.00")),
    ("Alder", Decimal("100.00")),
    ("Birch", Decimal("100.00")),
    (None, Decimal("30.00")),
]


def build_small_drop(
    drop_date: str = "2025-02-12", **overrides: list[str]
) -> dict[str, list[str]]:
    """Return the drop's CSV lines keyed by file name, applying any per-table `overrides`."""
    return {
        format_drop_file_name(drop_date, table): lines
        for table, lines in (TABLE_LINES | overrides).items()
    }
