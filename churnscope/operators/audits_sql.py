"""Plain DuckDB SQL stating the expected results of the raw-table audits in :mod:`churnscope.operators.audits`."""

from __future__ import annotations

_DATE_TEXT = r"trim(bank_doj, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_PARSED = (
    f"CASE WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    f"THEN try_strptime({_DATE_TEXT}, '%d/%m/%Y') END"
)

AUDIT_EXITED_ACTIVE_SQL = "SELECT * FROM churn WHERE exited = 1 AND is_active_member = 1"

AUDIT_NULLS_CHURN_SQL = """
SELECT * FROM churn
WHERE customer_id IS NULL OR credit_score IS NULL OR tenure IS NULL OR balance IS NULL
   OR num_of_products IS NULL OR has_cr_card IS NULL OR is_active_member IS NULL OR exited IS NULL
"""

AUDIT_NULLS_CUSTOMERINFO_SQL = """
SELECT * FROM customerinfo
WHERE customer_id IS NULL OR surname IS NULL OR age IS NULL OR gender_id IS NULL
   OR estimated_salary IS NULL OR geography_id IS NULL OR bank_doj IS NULL
"""

AUDIT_SURNAME_CHARS_SQL = """
SELECT surname, CAST(instr(surname, '?') AS INTEGER) AS position FROM customerinfo WHERE contains(surname, '?')
"""

AUDIT_JOIN_DATES_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id, bank_doj,
       CASE WHEN bank_doj IS NULL OR {_DATE_TEXT} = '' THEN 'missing' ELSE 'invalid' END AS reason
FROM customerinfo
WHERE ({_PARSED}) IS NULL
"""

AUDIT_REPEATED_CHURN_ROWS_SQL = """
SELECT customer_id, credit_score, tenure, balance, num_of_products, has_cr_card, is_active_member, exited,
       CAST(count(*) AS BIGINT) AS copies
FROM churn GROUP BY ALL HAVING count(*) >= 2
"""

AUDIT_DUPLICATE_KEYS_SQL = """
WITH ci_rows AS (SELECT customer_id, count(*) AS n FROM customerinfo GROUP BY ALL),
ci_versions AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM customerinfo) GROUP BY customer_id),
ch_rows AS (SELECT customer_id, count(*) AS n FROM churn GROUP BY ALL),
ch_versions AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM churn) GROUP BY customer_id)
SELECT 'customerinfo' AS table_name, CAST(r.customer_id AS BIGINT) AS customer_id,
       CAST(r.n AS BIGINT) AS rows, CAST(v.n AS BIGINT) AS versions
FROM ci_rows r JOIN ci_versions v ON r.customer_id = v.customer_id WHERE v.n >= 2
UNION ALL
SELECT 'churn', CAST(r.customer_id AS BIGINT), CAST(r.n AS BIGINT), CAST(v.n AS BIGINT)
FROM ch_rows r JOIN ch_versions v ON r.customer_id = v.customer_id WHERE v.n >= 2
"""

AUDIT_ORPHAN_CUSTOMERS_SQL = """
WITH a AS (SELECT customer_id, count(*) AS n FROM customerinfo GROUP BY 1),
b AS (SELECT customer_id, count(*) AS n FROM churn GROUP BY 1)
SELECT CAST(a.customer_id AS BIGINT) AS customer_id, 'churn' AS missing_from, CAST(a.n AS BIGINT) AS rows
FROM a WHERE a.customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL
SELECT CAST(b.customer_id AS BIGINT), 'customerinfo', CAST(b.n AS BIGINT)
FROM b WHERE b.customer_id NOT IN (SELECT customer_id FROM a)
"""

AUDIT_LOOKUP_COVERAGE_SQL = """
WITH ac AS (SELECT CAST(active_id AS INTEGER) AS active_id FROM activecustomer WHERE active_id IS DISTINCT FROM ''),
pairs AS (
    SELECT 'customerinfo.geography_id' AS source_column, geography_id AS code FROM customerinfo
    WHERE geography_id IS NOT NULL AND geography_id NOT IN (SELECT geography_id FROM geographies)
    UNION ALL
    SELECT 'customerinfo.gender_id', gender_id FROM customerinfo
    WHERE gender_id IS NOT NULL AND gender_id NOT IN (SELECT gender_id FROM gender)
    UNION ALL
    SELECT 'churn.exited', exited FROM churn
    WHERE exited IS NOT NULL AND exited NOT IN (SELECT exit_id FROM exitcustomer)
    UNION ALL
    SELECT 'churn.has_cr_card', has_cr_card FROM churn
    WHERE has_cr_card IS NOT NULL AND has_cr_card NOT IN (SELECT credit_id FROM creditcard)
    UNION ALL
    SELECT 'churn.is_active_member', is_active_member FROM churn
    WHERE is_active_member IS NOT NULL
      AND is_active_member NOT IN (SELECT active_id FROM ac WHERE active_id IS NOT NULL)
)
SELECT source_column, CAST(code AS INTEGER) AS code, CAST(count(*) AS BIGINT) AS rows FROM pairs GROUP BY 1, 2
"""
