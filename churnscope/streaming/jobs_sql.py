"""Plain DuckDB SQL stating the expected results of the final results of the streaming jobs."""

from __future__ import annotations

from churnscope.plans.sql_text import with_cleaned

STREAM_MONTHLY_JOINS_SQL = with_cleaned("""
SELECT CAST(year(bank_doj) AS INTEGER) AS join_year, CAST(month(bank_doj) AS INTEGER) AS join_month,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM ci WHERE bank_doj IS NOT NULL
GROUP BY 1, 2
""")

STREAM_DEDUP_CUSTOMERINFO_SQL = "SELECT DISTINCT * FROM customerinfo"

STREAM_QUARANTINE_CHURN_SQL = """
SELECT *, CASE WHEN customer_id IS NULL OR credit_score IS NULL OR tenure IS NULL OR balance IS NULL
                    OR num_of_products IS NULL OR has_cr_card IS NULL OR is_active_member IS NULL
                    OR exited IS NULL THEN 'null_value'
               ELSE 'bad_flag' END AS reason
FROM churn
WHERE customer_id IS NULL OR credit_score IS NULL OR tenure IS NULL OR balance IS NULL
   OR num_of_products IS NULL OR has_cr_card IS NULL OR is_active_member IS NULL OR exited IS NULL
   OR has_cr_card NOT IN (0, 1) OR is_active_member NOT IN (0, 1) OR exited NOT IN (0, 1)
"""

STREAM_BALANCE_DROP_BEFORE_EXIT_SQL = """
WITH balances AS (
    SELECT customer_id, delivered_at, max(balance) AS balance FROM account_snapshots WHERE balance IS NOT NULL GROUP BY 1, 2
), ends AS (
    SELECT customer_id, exit_date, arg_min(balance, delivered_at) AS first_balance, arg_max(balance, delivered_at) AS last_balance
    FROM exits JOIN balances USING (customer_id)
    WHERE CAST(delivered_at AS DATE) BETWEEN exit_date - 180 AND exit_date
    GROUP BY 1, 2
)
SELECT *, first_balance - last_balance AS balance_drop FROM ends WHERE last_balance < first_balance
"""
