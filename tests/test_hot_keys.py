"""A customer delivered thousands of times on both sides stays exact and cheap.

The joins count every matching pair, so one customer repeated 2,000 times in each
table stands for 4,000,000 pairs. The analyses collapse each side per customer
before joining, so they never build those pairs; DuckDB, which does, must agree.
The customers and accounts are made up for the test.
"""

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnscope import runs
from churnscope.operators import audits_sql
from churnscope.plans import analyses_sql, estimates_sql, profiles_sql
from tests.oracle import assert_same

COPIES = 2000


def _money(x):
    return Decimal(x).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    customers = [(7, "Hotson", 44, 1, _money("55000.10"), 1, "3/10/2019")] * COPIES
    customers += [(7, "Hotson", 44, 1, _money("56000.10"), 1, "3/10/2019")] * 3
    customers += [(i, f"Name{i}", 20 + i % 50, 1 + i % 2, _money(f"{1000 + 37 * i}.25"), 1 + i % 2, f"{1 + i % 28}/{1 + i % 12}/2018") for i in range(100, 400)]
    accounts = [(7, 610, 4, _money("120000.55"), 2, 1, 1, 1)] * COPIES
    accounts += [(7, 640, 5, _money("10.00"), 1, 0, 0, 0)] * 5
    accounts += [(i, 400 + i, i % 11, _money(f"{(i * 991) % 200000}.10"), 1 + i % 3, i % 2, (i // 2) % 2, 1 if i % 5 == 0 else 0) for i in range(100, 400)]
    money = pa.decimal128(18, 2)
    tables = {
        "customerinfo": (customers, [("customer_id", pa.int64()), ("surname", pa.string()), ("age", pa.int32()), ("gender_id", pa.int32()),
                                     ("estimated_salary", money), ("geography_id", pa.int32()), ("bank_doj", pa.string())]),
        "churn": (accounts, [("customer_id", pa.int64()), ("credit_score", pa.int32()), ("tenure", pa.int32()), ("balance", money),
                             ("num_of_products", pa.int32()), ("has_cr_card", pa.int32()), ("is_active_member", pa.int32()), ("exited", pa.int32())]),
        "geographies": ([(1, "North"), (2, "South")], [("geography_id", pa.int32()), ("geography_location", pa.string())]),
        "gender": ([(1, "Male"), (2, "Female")], [("gender_id", pa.int32()), ("gender_category", pa.string())]),
        "exitcustomer": ([(0, "Retained"), (1, "Exited")], [("exit_id", pa.int32()), ("exit_category", pa.string())]),
        "creditcard": ([(0, "No card"), (1, "Cardholder")], [("credit_id", pa.int32()), ("category", pa.string())]),
        "activecustomer": ([("0", "Inactive"), ("1", "Active"), ("", "")], [("active_id", pa.string()), ("active_category", pa.string())]),
    }
    for name, (rows, fields) in tables.items():
        schema = pa.schema(fields)
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


CASES = {
    "balance_by_region": analyses_sql.BALANCE_BY_REGION_SQL,
    "churn_rate_by_gender": analyses_sql.CHURN_RATE_BY_GENDER_SQL,
    "salary_by_gender_activity": analyses_sql.SALARY_BY_GENDER_ACTIVITY_SQL,
    "active_long_tenure_by_region": analyses_sql.ACTIVE_LONG_TENURE_BY_REGION_SQL,
    "tenure_by_age_bracket": analyses_sql.TENURE_BY_AGE_BRACKET_SQL,
    "corr_salary_balance_all": analyses_sql.CORR_SALARY_BALANCE_ALL_SQL,
    "corr_salary_credit_score": analyses_sql.CORR_SALARY_CREDIT_SCORE_SQL,
    "age_buckets_below_avg_cards": analyses_sql.AGE_BUCKETS_BELOW_AVG_CARDS_SQL,
    "location_churn_rank": analyses_sql.LOCATION_CHURN_RANK_SQL,
    "balance_age_segments": analyses_sql.BALANCE_AGE_SEGMENTS_SQL,
    "churn_rate_by_region": profiles_sql.CHURN_RATE_BY_REGION_SQL,
    "churn_segment_matrix": profiles_sql.CHURN_SEGMENT_MATRIX_SQL,
    "churn_kpi_summary": profiles_sql.CHURN_KPI_SUMMARY_SQL,
    "top_balances_per_region": profiles_sql.TOP_BALANCES_PER_REGION_SQL,
    "high_value_churners": profiles_sql.HIGH_VALUE_CHURNERS_SQL,
    "corr_salary_balance_by_region": profiles_sql.CORR_SALARY_BALANCE_BY_REGION_SQL,
    "balance_quartiles_by_region": profiles_sql.BALANCE_QUARTILES_BY_REGION_SQL,
    "approx_balance_quantiles_by_region": estimates_sql.APPROX_BALANCE_QUANTILES_BY_REGION_SQL,
    "audit_duplicate_keys": audits_sql.AUDIT_DUPLICATE_KEYS_SQL,
    "audit_repeated_churn_rows": audits_sql.AUDIT_REPEATED_CHURN_ROWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_customer_matches_the_pairwise_answer(spark, hot_folder, name):
    assert_same(getattr(runs, name)(spark, hot_folder), hot_folder, CASES[name])
