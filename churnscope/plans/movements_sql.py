"""Plain DuckDB SQL stating the expected results of :mod:`churnscope.plans.movements`."""

from __future__ import annotations

from churnscope.plans.sql_text import age_bracket, credit_segment, ratio, with_cleaned

_MEMBERS = """
, joins AS (
    SELECT customer_id, min(bank_doj) AS joined FROM ci GROUP BY 1 HAVING min(bank_doj) IS NOT NULL
), members AS (
    SELECT j.customer_id, j.joined, min(e.exit_date) AS gone
    FROM joins j LEFT JOIN exits e ON e.customer_id = j.customer_id AND e.exit_date >= j.joined
    GROUP BY 1, 2
)"""

MONTHLY_CHURN_RATE_SQL = with_cleaned(f"""{_MEMBERS}
, months AS (
    SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month
    FROM (SELECT joined AS day FROM members UNION ALL SELECT gone FROM members) WHERE day IS NOT NULL
), counted AS (
    SELECT month,
           count(*) FILTER (joined < month AND (gone IS NULL OR gone >= month)) AS customers_at_start,
           count(*) FILTER (date_trunc('month', joined) = month) AS joined_customers,
           count(*) FILTER (date_trunc('month', gone) = month) AS exited_customers
    FROM months, members GROUP BY 1
)
SELECT month, customers_at_start, joined_customers, exited_customers,
       customers_at_start + joined_customers - exited_customers AS customers_at_end,
       {ratio('100 * exited_customers', 'customers_at_start', 2)} AS churn_rate
FROM counted
""")

CUSTOMER_SURVIVAL_BY_REGION_SQL = with_cleaned(f"""{_MEMBERS}
, durations AS (
    SELECT DISTINCT g.geography_location, m.customer_id, m.gone IS NOT NULL AS has_left,
           CAST(coalesce(m.gone, l.day) - m.joined AS INTEGER) AS days
    FROM members m JOIN (SELECT max(exit_date) AS day FROM exits) l ON m.joined <= l.day
    JOIN ci USING (customer_id) JOIN geographies g ON ci.geography_id = g.geography_id
), per_day AS (
    SELECT geography_location, days, count(*) AS n, count(*) FILTER (has_left) AS exited_customers
    FROM durations GROUP BY 1, 2
), risks AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY geography_location ORDER BY days DESC) AS BIGINT) AS at_risk FROM per_day
)
SELECT geography_location, days, at_risk, exited_customers,
       product(1 - exited_customers / at_risk) OVER (PARTITION BY geography_location ORDER BY days) AS survival
FROM risks WHERE exited_customers > 0
""")

#: Without the p-value, which plain SQL has no function for.
SURVIVAL_DIFFERENCE_BY_REGION_SQL = with_cleaned(f"""{_MEMBERS}
, durations AS (
    SELECT DISTINCT g.geography_location, m.customer_id, m.gone IS NOT NULL AS has_left,
           CAST(coalesce(m.gone, l.day) - m.joined AS INTEGER) AS days
    FROM members m JOIN (SELECT max(exit_date) AS day FROM exits) l ON m.joined <= l.day
    JOIN ci USING (customer_id) JOIN geographies g ON ci.geography_id = g.geography_id
), totals AS (
    SELECT days, count(*) AS c, count(*) FILTER (has_left) AS x FROM durations GROUP BY 1
), events AS (
    SELECT days, x, n FROM (SELECT *, sum(c) OVER (ORDER BY days DESC) AS n FROM totals) WHERE x > 0
), regions AS (
    SELECT geography_location, count(*) AS customers, count(*) FILTER (has_left) AS exited_customers FROM durations GROUP BY 1
), risks AS (
    SELECT r.geography_location, e.days, e.x, e.n, count(d.customer_id) AS r
    FROM regions r CROSS JOIN events e LEFT JOIN durations d ON d.geography_location = r.geography_location AND d.days >= e.days
    GROUP BY 1, 2, 3, 4
), sums AS (
    SELECT geography_location, sum(x * r / n) AS expected_exits,
           sum(CASE WHEN n > 1 THEN x * (r / n) * (1 - r / n) * (n - x) / (n - 1) ELSE 0 END) AS variance
    FROM risks GROUP BY 1
)
SELECT geography_location, customers, exited_customers, expected_exits,
       CASE WHEN variance > 0 THEN (exited_customers - expected_exits) ** 2 / variance END AS chi_square
FROM regions JOIN sums USING (geography_location)
""")

POSSIBLE_DUPLICATE_CUSTOMERS_SQL = with_cleaned(r"""
, people AS (
    SELECT DISTINCT customer_id, age, gender_id, geography_id, bank_doj, regexp_replace(lower(surname), '^\s+|\s+$', '', 'g') AS name FROM ci
)
SELECT a.customer_id, b.customer_id AS other_customer_id, CAST(min(levenshtein(a.name, b.name)) AS INTEGER) AS surname_edits
FROM people a JOIN people b USING (age, gender_id, geography_id, bank_doj)
WHERE a.customer_id < b.customer_id AND a.name != '' AND b.name != '' AND levenshtein(a.name, b.name) <= 1
GROUP BY 1, 2
""")

#: Who is scored and whether they left; the probabilities are a model's.
EXIT_WARNING_CUSTOMERS_SQL = with_cleaned("""
, gone AS (SELECT customer_id, min(exit_date) AS exit_date FROM exits GROUP BY 1)
SELECT customer_id, CAST(coalesce(any_value(exit_date) > any_value(day), false) AS INTEGER) AS exited
FROM ci LEFT JOIN gone USING (customer_id), (SELECT max(exit_date) - 180 AS day FROM exits)
GROUP BY 1 HAVING min(bank_doj) <= any_value(day) AND coalesce(any_value(exit_date) > any_value(day), true)
""")

RECONCILE_EXITS_SQL = with_cleaned("""
, dated AS (
    SELECT customer_id, min(exit_date) AS exit_date, count(DISTINCT exit_date) AS dates
    FROM exits WHERE exit_date IS NOT NULL GROUP BY 1
), flagged AS (SELECT DISTINCT customer_id FROM churn WHERE exited = 1)
SELECT customer_id, 'flag_without_date' AS issue, CAST(NULL AS DATE) AS exit_date FROM flagged ANTI JOIN dated USING (customer_id)
UNION ALL SELECT customer_id, 'date_without_flag', exit_date FROM dated ANTI JOIN flagged USING (customer_id)
UNION ALL SELECT customer_id, 'several_dates', exit_date FROM dated WHERE dates > 1
UNION ALL SELECT d.customer_id, 'before_joining', any_value(d.exit_date)
FROM dated d JOIN ci USING (customer_id) GROUP BY 1 HAVING any_value(d.exit_date) < min(ci.bank_doj)
""")

BALANCE_CHANGE_BY_SNAPSHOT_SQL = """
WITH each AS (
    SELECT customer_id, delivered_at, max(tenure) AS tenure, max(balance) AS balance
    FROM account_snapshots WHERE balance IS NOT NULL GROUP BY 1, 2
), pairs AS (
    SELECT *, lag(balance) OVER (PARTITION BY customer_id ORDER BY delivered_at) AS previous_balance FROM each
)
SELECT customer_id, delivered_at, tenure, previous_balance, balance, balance - previous_balance AS balance_change,
       (SELECT min(exit_date) FROM exits e WHERE e.customer_id = pairs.customer_id) AS exit_date
FROM pairs WHERE previous_balance IS NOT NULL
"""

BALANCE_FLOW_BY_REGION_SQL = with_cleaned("""
, gone AS (SELECT customer_id, min(exit_date) AS exit_date FROM exits GROUP BY 1)
, each AS (
    SELECT customer_id, delivered_at, any_value(exit_date) AS exit_date, max(balance) AS balance
    FROM account_snapshots LEFT JOIN gone USING (customer_id)
    WHERE balance IS NOT NULL AND (exit_date IS NULL OR CAST(delivered_at AS DATE) <= exit_date) GROUP BY 1, 2
), steps AS (
    SELECT *, balance - lag(balance) OVER (PARTITION BY customer_id ORDER BY delivered_at) AS change FROM each
), events AS (
    SELECT customer_id, date_trunc('month', delivered_at) AS month, CASE WHEN change IS NULL THEN balance ELSE 0 END AS first_balance,
           CASE WHEN change > 0 THEN change ELSE 0 END AS increase, CASE WHEN change < 0 THEN -change ELSE 0 END AS decrease, 0 AS lost_balance
    FROM steps
    UNION ALL
    SELECT customer_id, date_trunc('month', any_value(exit_date)), 0, 0, 0, arg_max(balance, delivered_at)
    FROM each WHERE exit_date IS NOT NULL GROUP BY 1
), months AS (
    SELECT geography_location, CAST(month AS DATE) AS month, sum(first_balance) AS first_balance, sum(increase) AS increase,
           sum(decrease) AS decrease, sum(lost_balance) AS lost_balance
    FROM events JOIN (SELECT DISTINCT customer_id, geography_location FROM ci JOIN geographies USING (geography_id)) USING (customer_id)
    GROUP BY 1, 2
), closed AS (
    SELECT *, sum(first_balance + increase - decrease - lost_balance) OVER (PARTITION BY geography_location ORDER BY month) AS closing_balance FROM months
)
SELECT geography_location, month, coalesce(lag(closing_balance) OVER (PARTITION BY geography_location ORDER BY month), 0) AS opening_balance,
       first_balance, increase, decrease, lost_balance, closing_balance
FROM closed
""")

ACCOUNT_HISTORY_SQL = """
WITH each AS (
    SELECT customer_id, delivered_at, max(tenure) AS tenure, max(balance) AS balance FROM account_snapshots GROUP BY 1, 2
), known AS (
    SELECT customer_id, delivered_at, last_value(tenure IGNORE NULLS) OVER w AS tenure, last_value(balance IGNORE NULLS) OVER w AS balance
    FROM each WINDOW w AS (PARTITION BY customer_id ORDER BY delivered_at)
), compared AS (
    SELECT *, row_number() OVER w AS n, lag(tenure) OVER w AS old_tenure, lag(balance) OVER w AS old_balance
    FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY delivered_at)
)
SELECT customer_id, delivered_at AS valid_from, lead(delivered_at) OVER (PARTITION BY customer_id ORDER BY delivered_at) AS valid_to, tenure, balance
FROM compared WHERE n = 1 OR tenure IS DISTINCT FROM old_tenure OR balance IS DISTINCT FROM old_balance
"""

REFRESH_ACCOUNT_TABLE_SQL = with_cleaned("""
, balances AS (
    SELECT DISTINCT ON (customer_id) customer_id, balance FROM account_snapshots WHERE balance IS NOT NULL
    ORDER BY customer_id, delivered_at DESC, balance DESC
), tenures AS (
    SELECT DISTINCT ON (customer_id) customer_id, tenure FROM account_snapshots WHERE tenure IS NOT NULL
    ORDER BY customer_id, delivered_at DESC, tenure DESC
)
SELECT DISTINCT ch.customer_id, credit_score, coalesce(t.tenure, ch.tenure) AS tenure, coalesce(b.balance, ch.balance) AS balance,
       num_of_products, has_cr_card, is_active_member, exited
FROM ch LEFT JOIN balances b USING (customer_id) LEFT JOIN tenures t USING (customer_id)
""")

RETENTION_TARGET_LIST_SQL = with_cleaned(f"""
, pairs AS (
    SELECT ci.customer_id, geography_location, gender_category, {age_bracket('age')} AS age_bracket,
           {credit_segment('credit_score')} AS credit_band, balance, exited
    FROM ci JOIN ch USING (customer_id) JOIN geographies USING (geography_id) JOIN gender USING (gender_id)
), rates AS (
    SELECT geography_location, gender_category, age_bracket, credit_band,
           {ratio('100 * count(DISTINCT customer_id) FILTER (exited = 1)', 'count(DISTINCT customer_id)', 2)} AS exit_rate
    FROM pairs GROUP BY 1, 2, 3, 4
), retained AS (
    SELECT customer_id FROM pairs GROUP BY 1 HAVING bool_or(exited = 0) AND NOT coalesce(bool_or(exited = 1), false)
), balances AS (
    SELECT customer_id, geography_location, gender_category, age_bracket, credit_band, max(balance) AS balance
    FROM pairs SEMI JOIN retained USING (customer_id) GROUP BY 1, 2, 3, 4, 5
)
SELECT customer_id, geography_location, gender_category, age_bracket, credit_band, balance, exit_rate,
       {ratio('balance * CAST(exit_rate AS DECIMAL(5, 2))', '100', 2, num_scale=4)} AS balance_at_risk
FROM balances JOIN rates USING (geography_location, gender_category, age_bracket, credit_band)
""")

_PERSONAL = ("surname", "age", "gender_id", "estimated_salary", "geography_id", "bank_doj")
_BANKING = ("credit_score", "tenure", "balance", "num_of_products", "has_cr_card", "is_active_member", "exited")


def _settled(column: str) -> str:
    by_tenure = f"arg_max({column}, (coalesce(tenure, -1), {column})) FILTER ({column} IS NOT NULL)"
    left = {"exited": "1", "is_active_member": "0"}.get(column)
    return f"CASE WHEN max(exited) = 1 THEN {left} ELSE {by_tenure} END AS {column}" if left else f"{by_tenure} AS {column}"


def _disagreeing(columns: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in columns) + "]"


CUSTOMER_MASTER_SQL = f"""
WITH accounts AS ({REFRESH_ACCOUNT_TABLE_SQL}), customers AS ({with_cleaned(r"SELECT * REPLACE (CASE WHEN regexp_matches(surname, '\S') THEN surname END AS surname) FROM ci")})
, people AS (
    SELECT customer_id, {", ".join(f"{'min' if c == 'bank_doj' else 'max'}({c}) AS {c}" for c in _PERSONAL)}, {_disagreeing(_PERSONAL)} AS c1
    FROM customers GROUP BY 1
), held AS (SELECT customer_id, {", ".join(map(_settled, _BANKING))}, {_disagreeing(_BANKING)} AS c2 FROM accounts GROUP BY 1)
SELECT customer_id, {", ".join(_PERSONAL + _BANKING)}, exit_date,
       list_sort(list_filter(list_concat(c1, c2), lambda c: c IS NOT NULL)) AS conflicts
FROM people FULL JOIN held USING (customer_id) LEFT JOIN (SELECT customer_id, min(exit_date) AS exit_date FROM exits GROUP BY 1) USING (customer_id)
"""
