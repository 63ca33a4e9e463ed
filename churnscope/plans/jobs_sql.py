"""Plain DuckDB SQL stating the expected results of the cleaning jobs in :mod:`churnscope.plans.jobs`."""

from __future__ import annotations

from churnscope.plans.sql_text import with_cleaned

CLEAN_CUSTOMERINFO_SQL = with_cleaned("""
SELECT CAST(customer_id AS BIGINT) AS customer_id, surname, age, gender_id, estimated_salary, geography_id, bank_doj
FROM ci
""")

CLEAN_CHURN_SQL = with_cleaned("SELECT * FROM ch")

CLEAN_ACTIVECUSTOMER_SQL = with_cleaned("SELECT active_id, active_category FROM ac")

RENAME_CARD_COLUMN_SQL = with_cleaned("""
SELECT customer_id, credit_score, tenure, balance, num_of_products, has_cr_card AS has_creditcard,
       is_active_member, exited
FROM ch
""")

CLEAN_BANK_TABLES_SQL = with_cleaned("""
SELECT 'customerinfo' AS table_name, (SELECT count(*) FROM customerinfo) AS rows_in, (SELECT count(*) FROM ci) AS rows_out
UNION ALL SELECT 'churn', (SELECT count(*) FROM churn), (SELECT count(*) FROM ch)
UNION ALL SELECT 'geographies', (SELECT count(*) FROM geographies), (SELECT count(*) FROM geographies)
UNION ALL SELECT 'gender', (SELECT count(*) FROM gender), (SELECT count(*) FROM gender)
UNION ALL SELECT 'exitcustomer', (SELECT count(*) FROM exitcustomer), (SELECT count(*) FROM exitcustomer)
UNION ALL SELECT 'creditcard', (SELECT count(*) FROM creditcard), (SELECT count(*) FROM creditcard)
UNION ALL SELECT 'activecustomer', (SELECT count(*) FROM activecustomer), (SELECT count(*) FROM ac)
""")

APPLY_FLAG_REPAIR_UPDATE_SQL = """
SELECT customer_id, credit_score, tenure, balance, num_of_products, has_cr_card,
       CAST(0 AS INTEGER) AS is_active_member, exited
FROM churn WHERE exited = 1 AND is_active_member = 1
"""

STRIP_SURNAME_UPDATE_SQL = """
SELECT customer_id, surname AS old_surname, replace(surname, '?', '') AS new_surname
FROM customerinfo WHERE contains(surname, '?')
"""
