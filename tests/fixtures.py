"""Small hand-made inputs with the edge cases, shared by several tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from agora import schema as S


def ts(h: int, m: int, s: int = 0, us: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h, m, s, us)


# One batch with the graph edge cases, 5-minute horizon ending at 10:00.
EDGE_CASE_EVENTS = [
    (ts(9, 54, 59, 999999), "usr_3", "Nice", "prod_3", "Maison", "sel_2", "AIME", 80.0, "f1"),  # just outside
    (ts(9, 55), "usr_1", "Paris", "prod_1", "Mode", "sel_1", "AIME", 20.0, "f1"),  # on the bound
    (ts(9, 57), "usr_1", "Lyon", "prod_1", "Mode", "sel_1", "AIME", 20.0, "f1"),  # second city
    (ts(9, 58), "usr_2", "Lille", "prod_1", "Mode", "sel_1", "VOUT", 25.5, "f2"),  # second price
    (ts(9, 59), "usr_2", "Lille", "prod_2", "Electronique", "sel_2", "ACHAT", 300.0, "f2"),
    (ts(9, 59, 30), None, None, "prod_2", "Electronique", "sel_2", "AIME", 300.0, "f2"),  # null id
    (ts(10, 0), "usr_4", None, "prod_2", "Electronique", "sel_1", "VOUT", 300.0, "f3"),  # null label
    (None, "usr_5", "Paris", "prod_3", "Maison", "sel_2", "ACHAT", 80.0, "f3"),  # null time
]

EXPECTED_DEGREES = {
    ("prod_1", "Product", "Mode", 5, 0, 5),
    ("prod_2", "Product", "Electronique", 5, 0, 5),
    ("sel_1", "Seller", "Vendeur", 0, 3, 3),
    ("usr_1", "User", "Acheteur (Lyon)", 0, 2, 2),
    ("usr_1", "User", "Acheteur (Paris)", 0, 2, 2),
    ("usr_2", "User", "Acheteur (Lille)", 0, 2, 2),
    ("sel_2", "Seller", "Vendeur", 0, 1, 1),
    ("usr_4", "User", None, 0, 1, 1),
    (None, "User", None, 0, 0, 0),
}


def edge_case_events(spark):
    return spark.createDataFrame(EDGE_CASE_EVENTS, S.INTERACTION_SCHEMA)
