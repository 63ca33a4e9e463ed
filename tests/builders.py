"""Small hand-made bank tables for edge-case tests.

Every name, date, code and amount here and in the tests that use these builders is
made up for the tests, including the deliberately broken surnames and dates.
"""

from decimal import Decimal

from churnscope.operators.cleaning import clean
from churnscope.schemas import RAW_SCHEMAS
from churnscope.sources.tables import Tables

LOOKUPS = {
    "geographies": [(1, "North"), (2, "South")],
    "gender": [(1, "Male"), (2, "Female")],
    "exitcustomer": [(0, "Retained"), (1, "Exited")],
    "creditcard": [(0, "No card"), (1, "Cardholder")],
    "activecustomer": [("0", "Inactive"), ("1", "Active"), ("", ""), ("", "")],
}


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def customer(cid, surname="Smith", age=40, gender=1, salary=1000, region=1, doj="1/1/2019"):
    return (cid, surname, age, gender, money(salary), region, doj)


def account(cid, score=650, tenure=3, balance=100, products=1, card=1, active=0, exited=0):
    return (cid, score, tenure, money(balance), products, card, active, exited)


def raw_tables(spark, customers, accounts, **lookups) -> Tables:
    rows = {"customerinfo": customers, "churn": accounts, **LOOKUPS, **lookups}
    return Tables(**{name: spark.createDataFrame(rows[name], schema) for name, schema in RAW_SCHEMAS.items()})


def cleaned_tables(spark, customers, accounts, **lookups) -> Tables:
    return clean(raw_tables(spark, customers, accounts, **lookups))
