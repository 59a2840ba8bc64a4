"""Small hand-written raw tables with the edge cases the models must handle.

All ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from retail_marts.schemas import DATASETS


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


ORDERS = [
    ("o1", "c1", "2017-06-01 23:59:00", "2017-06-02 00:01:00"),
    ("o2", "c1", "2017-06-30 23:59:59", "2017-07-10 08:00:00"),
    ("o3", "c2", "2017-07-01 00:00:00", None),
    ("o4", "c9", "2017-05-31 12:00:00", "2017-05-31 18:00:00"),
    ("o5", "c2", "2017-06-15 10:00:00", None),
    ("o6", None, "2017-06-10 09:00:00", None),
    (None, "c1", "2017-06-11 09:00:00", None),
]
ITEMS = [
    ("o1", "p1", 10.0),
    ("o1", "p1", 10.0),
    ("o2", "p2", 5.5),
    ("o3", "p2", 7.25),
    ("o4", "p9", 100.0),
    ("o6", "p1", 3.0),
    ("o7", "p1", 99.0),
    (None, "p1", 1.0),
]
CUSTOMERS = [("c1", "AA", "11111"), ("c1", "AA", "22222"), ("c2", "BB", "33333"), (None, "CC", "44444")]
PRODUCTS = [("p1", "toys"), ("p2", None), ("p2", "unknown"), (None, "toys")]


def raw_tables(spark) -> dict:
    s = {name: d.schema for name, d in DATASETS.items()}
    orders = [
        (o, c, "delivered", _ts(p), _ts(p), None, _ts(d), _ts("2017-08-01 00:00:00")) for o, c, p, d in ORDERS
    ]
    items = [(o, 1, p, "s1", None, price, 1.0) for o, p, price in ITEMS]
    customers = [(c, f"u{c}", z, "city", st) for c, st, z in CUSTOMERS]
    products = [(p, cat, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for p, cat in PRODUCTS]
    payments = [("o1", 1, "voucher", 0, 10.0), ("o1", 2, "voucher", 0, 10.0), (None, 1, "boleto", 1, 5.0)]
    sellers = [("s1", "01234", "town", "AA")]
    rows = {
        "orders": orders,
        "order_items": items,
        "customers": customers,
        "products": products,
        "payments": payments,
        "sellers": sellers,
    }
    return {name: spark.createDataFrame(rows[name], s[name]) for name in DATASETS}


def write_raw_folder(spark, folder: str) -> str:
    """Store the tables as a folder of raw tables (raw_<dataset>.parquet)."""
    for name, df in raw_tables(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/raw_{name}.parquet")
    return folder
