"""Forecasts of exits and the factors behind their timing; all customers here are made up for the tests."""

import os
import random
from datetime import date, timedelta

import pytest
from churnscope.plans import identities, models
from churnscope.schemas import CLEAN_CUSTOMERINFO, EXITS
from tests.builders import account, cleaned_tables, customer
from tests.conftest import data

SF = data("sf0.01")


def test_time_factors_are_recovered(spark):
    pick = random.Random(2)
    people, accounts, exits = [], [], []
    for i in range(6000):
        age, gender, card = pick.randint(20, 80), pick.randint(1, 2), pick.randint(0, 1)
        # Ten more years of age shorten the time to exit to 0.7, the second gender lengthens it to 1.5.
        days = 2500 * 0.7 ** (age / 10) * 1.5 ** (gender - 1) * pick.expovariate(1) ** 0.5 + 1
        people.append(customer(i, age=age, gender=gender, doj="1/1/2019"))
        accounts.append(account(i, score=pick.randint(400, 800), card=card))
        if days < 700:
            exits.append((i, date(2019, 1, 1) + timedelta(days=int(days))))
    exits.append((0, date(2020, 12, 1)))
    people += people[:50] + [customer(1, age=99), customer(7000, region=2)]  # repeated, contradictory, and in a region that nobody leaves
    accounts.append(account(7000))
    t = cleaned_tables(spark, people, accounts)
    found = {r.factor: r.time_ratio for r in models.exit_time_factors(t, spark.createDataFrame(exits, EXITS)).collect()}
    assert found == pytest.approx({"age": 0.7, "credit_score": 1.0, "gender_id=2": 1.5, "has_cr_card=1": 1.0}, rel=0.05)


def test_duplicates_are_found_under_common_surnames(spark):
    names = ["Smith", " smith\t", "Smyth", "Smiths", "mith", "Schmidt", "", None, "Müller", "MÜLER", "O"]
    people = spark.createDataFrame([(i, n, 40, 1, None, 1, date(2020, 1, 1)) for i, n in enumerate(names)] + [(0, "Smith", 41, 1, None, 1, date(2020, 1, 1)), (20, "Smith", None, 1, None, 1, date(2020, 1, 1))], CLEAN_CUSTOMERINFO)
    found = {tuple(r) for r in identities.possible_duplicate_customers(people).collect()}
    assert found == {(0, 1, 0), (0, 2, 1), (0, 3, 1), (0, 4, 1), (1, 2, 1), (1, 3, 1), (1, 4, 1), (8, 9, 1)}


@pytest.mark.parametrize("busy", [2, 500])
def test_duplicates_are_the_same_in_small_and_in_busy_groups(spark, busy):
    names = {1: ["Smith", "Smyth"], 2: ["Okafor", "Okafo", "okafor", "Stone", "Store", "tone"]}
    people = [(10 * region + i, n, 40, 1, None, region, date(2020, 1, 1)) for region, group in names.items() for i, n in enumerate(group)]
    found = identities.possible_duplicate_customers(spark.createDataFrame(people, CLEAN_CUSTOMERINFO), busy)
    assert {tuple(r) for r in found.collect()} == {(10, 11, 1), (20, 21, 1), (20, 22, 0), (21, 22, 1), (23, 24, 1), (23, 25, 1)}
