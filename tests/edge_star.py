"""A small hand-built star with the edge cases of the reports: ties, zero and NULL
profit, an orphan line, a customer without sales, repeated names and a NULL state.
All names and values are made up for the tests."""

import datetime
from decimal import Decimal

from martlens.sources.star import CUSTOMERS, FACT, ORDERS, PRODUCTS, SCHEMAS, SHIPMENTS, star_from_tables

T0 = datetime.datetime(2023, 1, 1, 0, 0, 0)

# market_fact_id, ord_id, prod_id, ship_id, cust_id, sales, discount, qty, profit, shipping_cost, base_margin
LINES = [
    ("f01", 1, 1, 1, 1, "3000.00", "0.00", 1, "500.00", "1.00", "0.50"),
    ("f02", 1, 2, 1, 1, "1000.00", "0.03", 2, "500.01", "1.01", "0.40"),
    ("f03", 2, 1, 2, 1, "4000.00", "0.04", 3, "0.00", "5.00", None),
    ("f04", 3, 3, 3, 1, "1000.00", "0.07", 4, "-500.00", "5.00", "0.60"),
    ("f05", 4, 3, 4, 1, "1000.00", "0.08", 5, "-500.01", "5.00", "0.60"),
    ("f06", 5, 1, 5, 2, "9999.99", None, 6, None, "5.00", "0.50"),
    ("f07", 6, 2, 6, 3, "5000.00", "0.01", 7, "0.01", "5.00", "0.40"),
    ("f08", 7, 2, 7, 3, "4999.99", "0.10", 8, "100.00", None, "0.40"),
    ("f09", 8, 4, 8, 4, "0.00", "0.00", 9, "-1.00", "5.00", None),
    ("f10", 9, 1, 9, 99, "50.00", "0.00", 10, "10.00", "5.00", "0.50"),
]
CUSTOMER_ROWS = [
    (1, "Alder", "Northport", "North", "CORPORATE"),
    (2, "Birch", "Southby", "South", "CONSUMER"),
    (3, "Alder", "Northport", "North", "CONSUMER"),
    (4, "Cedar", None, None, "HOME OFFICE"),
    (5, "Elm", "Southby", "South", "CONSUMER"),
]
ORDER_ROWS = [
    (1, "2020-01-01", "HIGH"), (2, "2020-01-01", "LOW"), (3, "2020-02-28", "HIGH"), (4, "2020-03-01", "LOW"),
    (5, "2020-12-31", "HIGH"), (6, "2022-01-01", "LOW"), (7, "2022-01-02", "HIGH"), (8, "2022-06-01", "LOW"),
    (9, "2022-06-30", "HIGH"),
]
PRODUCT_ROWS = [
    (1, "Technology", "Phones"), (2, "Office Supplies", "Paper"), (3, "Furniture", "Tables"),
    (4, "Office Supplies", "Samples"), (5, "Technology", "Copiers"),
]


def _dec(x):
    return None if x is None else Decimal(x)


def edge_star(spark, lines=LINES, customers=CUSTOMER_ROWS):
    fact = [
        (i, o, p, s, c, _dec(sa), _dec(di), q, _dec(pr), _dec(sh), _dec(bm), T0 + datetime.timedelta(hours=n))
        for n, (i, o, p, s, c, sa, di, q, pr, sh, bm) in enumerate(lines)
    ]
    orders = [(o, datetime.date.fromisoformat(d), pr) for o, d, pr in ORDER_ROWS]
    ships = [(s, "AIR" if s == 1 else "TRUCK", None) for s in range(1, 10)]
    return star_from_tables(
        {
            FACT: spark.createDataFrame(fact, SCHEMAS[FACT]),
            CUSTOMERS: spark.createDataFrame(customers, SCHEMAS[CUSTOMERS]),
            ORDERS: spark.createDataFrame(orders, SCHEMAS[ORDERS]),
            PRODUCTS: spark.createDataFrame(PRODUCT_ROWS, SCHEMAS[PRODUCTS]),
            SHIPMENTS: spark.createDataFrame(ships, SCHEMAS[SHIPMENTS]),
        }
    )
