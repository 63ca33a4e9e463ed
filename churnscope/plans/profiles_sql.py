"""Plain DuckDB SQL stating the expected results of the profiles in :mod:`churnscope.plans.profiles`."""

from __future__ import annotations

from churnscope.plans.sql_text import age_bracket, credit_segment, pearson, ratio, with_cleaned


def _exit_rates_sql(keys: list[tuple[str, str]], source: str) -> str:
    """Distinct customers, distinct exited customers and their rate per key, written directly."""
    select_keys = ", ".join(f"{expr} AS {name}" for expr, name in keys)
    group = ", ".join(str(i) for i in range(1, len(keys) + 1))
    return with_cleaned(f"""
SELECT {select_keys},
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT CASE WHEN exited = 1 THEN customer_id END) AS BIGINT) AS exited_customers,
       {ratio('100 * count(DISTINCT CASE WHEN exited = 1 THEN customer_id END)', 'count(DISTINCT customer_id)', 2)}
           AS exit_rate
FROM ({source}) AS src
GROUP BY {group}
""")


_CI_CH = "SELECT c.*, ch.credit_score, ch.tenure, ch.balance, ch.num_of_products, ch.has_cr_card, " \
         "ch.is_active_member, ch.exited FROM ci c JOIN ch ON c.customer_id = ch.customer_id"
_CI_CH_REGION_GENDER = (
    "SELECT x.*, g.geography_location, gen.gender_category FROM (" + _CI_CH + ") x "
    "JOIN geographies g ON x.geography_id = g.geography_id JOIN gender gen ON x.gender_id = gen.gender_id"
)
_CI_CH_REGION = (
    "SELECT x.*, g.geography_location FROM (" + _CI_CH + ") x JOIN geographies g ON x.geography_id = g.geography_id"
)

CHURN_RATE_BY_REGION_SQL = _exit_rates_sql(
    [("CAST(geography_id AS INTEGER)", "geography_id"), ("geography_location", "geography_location")], _CI_CH_REGION
)
CHURN_RATE_BY_AGE_BRACKET_SQL = _exit_rates_sql([(age_bracket("age"), "age_bracket")], _CI_CH)
CHURN_RATE_BY_TENURE_SQL = _exit_rates_sql([("CAST(tenure AS INTEGER)", "tenure")], "SELECT * FROM ch")
CHURN_RATE_BY_PRODUCT_COUNT_SQL = _exit_rates_sql(
    [("CAST(num_of_products AS INTEGER)", "num_of_products")], "SELECT * FROM ch"
)
CHURN_RATE_BY_CARD_AND_PRODUCTS_SQL = _exit_rates_sql(
    [("CAST(has_cr_card AS INTEGER)", "has_cr_card"), ("CAST(num_of_products AS INTEGER)", "num_of_products")],
    "SELECT * FROM ch",
)
CHURN_RATE_BY_ACTIVITY_SQL = _exit_rates_sql(
    [("CAST(is_active_member AS INTEGER)", "is_active_member")], "SELECT * FROM ch"
)
GENDER_REGION_CHURN_SQL = _exit_rates_sql(
    [("geography_location", "geography_location"), ("gender_category", "gender_category")], _CI_CH_REGION_GENDER
)
CHURN_SEGMENT_MATRIX_SQL = _exit_rates_sql(
    [
        ("geography_location", "geography_location"),
        ("gender_category", "gender_category"),
        (age_bracket("age"), "age_bracket"),
        (credit_segment("credit_score"), "credit_band"),
    ],
    _CI_CH_REGION_GENDER,
)
CHURN_SEGMENT_SUBTOTALS_SQL = with_cleaned(f"""
, joined AS (
    SELECT geography_location, gender_category, {age_bracket("age")} AS age_bracket, {credit_segment("credit_score")} AS credit_band,
           customer_id, exited
    FROM ({_CI_CH_REGION_GENDER})
), counted AS (
    SELECT geography_location, gender_category, age_bracket, credit_band, count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (exited = 1) AS exited_customers
    FROM joined GROUP BY CUBE (geography_location, gender_category, age_bracket, credit_band)
)
SELECT *, {ratio("100 * exited_customers", "customers", 2)} AS exit_rate FROM counted WHERE customers > 0
""")
JOIN_COHORT_CHURN_SQL = _exit_rates_sql(
    [("CAST(year(bank_doj) AS INTEGER)", "join_year"), ("CAST(month(bank_doj) AS INTEGER)", "join_month")], _CI_CH
)

CREDIT_SCORE_HISTOGRAM_SQL = with_cleaned(f"""
, bins AS (
    SELECT ex.exit_category, CAST(floor(ch.credit_score / 50) * 50 AS INTEGER) AS bin_start,
           CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ch.customer_id) AS BIGINT) AS customers
    FROM ch JOIN exitcustomer ex ON ch.exited = ex.exit_id
    WHERE ch.credit_score IS NOT NULL
    GROUP BY 1, 2
)
SELECT exit_category, bin_start, rows, customers,
       {ratio('rows', 'sum(rows) OVER (PARTITION BY exit_category)', 6)} AS share
FROM bins
""")

CHURN_KPI_SUMMARY_SQL = with_cleaned(f"""
, j AS (SELECT c.customer_id, c.estimated_salary, ch.balance, ch.exited, ch.is_active_member
        FROM ci c JOIN ch ON c.customer_id = ch.customer_id)
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT CASE WHEN exited = 1 THEN customer_id END) AS BIGINT) AS exited_customers,
       {ratio('100 * count(DISTINCT CASE WHEN exited = 1 THEN customer_id END)', 'count(DISTINCT customer_id)', 2)}
           AS exit_rate,
       CAST(sum(balance) AS DOUBLE) AS total_balance,
       {ratio('sum(balance)', 'count(balance)', 2, 2)} AS avg_balance,
       {ratio('sum(estimated_salary)', 'count(estimated_salary)', 2, 2)} AS avg_salary,
       CAST(count(DISTINCT CASE WHEN is_active_member = 1 THEN customer_id END) AS BIGINT) AS active_customers
FROM j
""")

CUSTOMER_360_SQL = with_cleaned(f"""
SELECT CAST(c.customer_id AS BIGINT) AS customer_id, c.surname, c.age, c.gender_id, c.estimated_salary,
       c.geography_id, c.bank_doj, ch.credit_score, ch.tenure, ch.balance, ch.num_of_products, ch.has_cr_card,
       ch.is_active_member, ch.exited, g.geography_location, gen.gender_category, ex.exit_category,
       cc.category AS card_category, ac.active_category,
       CAST(year(c.bank_doj) AS INTEGER) AS join_year,
       {age_bracket('c.age')} AS age_bracket,
       {credit_segment('ch.credit_score')} AS credit_band
FROM ci c
LEFT JOIN ch ON c.customer_id = ch.customer_id
LEFT JOIN geographies g ON c.geography_id = g.geography_id
LEFT JOIN gender gen ON c.gender_id = gen.gender_id
LEFT JOIN exitcustomer ex ON ch.exited = ex.exit_id
LEFT JOIN creditcard cc ON ch.has_cr_card = cc.credit_id
LEFT JOIN ac ON ch.is_active_member = ac.active_id
""")

MONTHLY_JOIN_RUNNING_TOTAL_SQL = with_cleaned("""
, m AS (
    SELECT CAST(year(bank_doj) AS INTEGER) AS join_year, CAST(month(bank_doj) AS INTEGER) AS join_month,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS joins
    FROM ci WHERE bank_doj IS NOT NULL GROUP BY 1, 2
)
SELECT join_year, join_month, joins,
       CAST(sum(joins) OVER (ORDER BY join_year, join_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_total
FROM m
""")

JOINS_YEAR_OVER_YEAR_SQL = with_cleaned(f"""
, y AS (
    SELECT CAST(year(bank_doj) AS INTEGER) AS year, CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customer
    FROM ci WHERE bank_doj IS NOT NULL GROUP BY 1
)
SELECT cur.year, cur.total_customer, prev.total_customer AS previous_total,
       {ratio('100 * (cur.total_customer - prev.total_customer)', 'prev.total_customer', 2)} AS change_pct
FROM y cur LEFT JOIN y prev ON prev.year = cur.year - 1
""")

_REGION_ROWS = """
, r AS (
    SELECT c.customer_id, g.geography_location, ch.balance, ch.exited, c.estimated_salary
    FROM ci c JOIN ch ON c.customer_id = ch.customer_id JOIN geographies g ON c.geography_id = g.geography_id
)"""

TOP_BALANCES_PER_REGION_SQL = with_cleaned(_REGION_ROWS + """
, best AS (SELECT geography_location, customer_id, max(balance) AS balance FROM r
           WHERE balance IS NOT NULL GROUP BY 1, 2)
SELECT geography_location, balance_rank, customer_id, balance FROM (
    SELECT geography_location,
           CAST(row_number() OVER (PARTITION BY geography_location ORDER BY balance DESC, customer_id ASC)
                AS INTEGER) AS balance_rank,
           CAST(customer_id AS BIGINT) AS customer_id, balance
    FROM best
) WHERE balance_rank <= 10
""")

BALANCE_OUTLIERS_BY_REGION_SQL = with_cleaned(_REGION_ROWS + """
, s AS (SELECT geography_location, avg(CAST(balance AS DOUBLE)) AS m, stddev_pop(CAST(balance AS DOUBLE)) AS sd
        FROM r WHERE balance IS NOT NULL GROUP BY 1)
SELECT DISTINCT CAST(r.customer_id AS BIGINT) AS customer_id, r.geography_location, r.balance,
       round((CAST(r.balance AS DOUBLE) - s.m) / s.sd, 4) AS z_score
FROM r JOIN s ON r.geography_location = s.geography_location
WHERE r.balance IS NOT NULL AND s.sd > 0 AND abs(CAST(r.balance AS DOUBLE) - s.m) > 3 * s.sd
""")

HIGH_VALUE_CHURNERS_SQL = with_cleaned(_REGION_ROWS + f"""
, s AS (SELECT geography_location, sum(balance) AS total, count(balance) AS n FROM r GROUP BY 1)
SELECT DISTINCT CAST(r.customer_id AS BIGINT) AS customer_id, r.geography_location, r.balance,
       {ratio('s.total', 's.n', 2, 2)} AS region_avg_balance
FROM r JOIN s ON r.geography_location = s.geography_location
WHERE r.exited = 1 AND r.balance * s.n > s.total
""")

CORR_SALARY_BALANCE_BY_REGION_SQL = with_cleaned(_REGION_ROWS + f"""
SELECT geography_location,
       CAST(count(CASE WHEN estimated_salary IS NOT NULL AND balance IS NOT NULL THEN 1 END) AS BIGINT) AS pairs,
       round({pearson('estimated_salary', 'balance')}, 4) AS correlation
FROM r GROUP BY geography_location
""")

BALANCE_DECILE_CHURN_SQL = with_cleaned(f"""
, b AS (SELECT balance, exited FROM ch WHERE balance IS NOT NULL),
ranked AS (
    SELECT balance, exited,
           CAST(1 + (10 * (rank() OVER (ORDER BY balance) - 1)) // (count(*) OVER ()) AS INTEGER) AS decile
    FROM b
)
SELECT decile, CAST(count(*) AS BIGINT) AS rows, min(balance) AS min_balance, max(balance) AS max_balance,
       {ratio('100 * sum(exited)', 'count(*)', 2)} AS exit_rate
FROM ranked GROUP BY decile
""")

BALANCE_QUARTILES_BY_REGION_SQL = with_cleaned(_REGION_ROWS + """
, s AS (
    SELECT geography_location, balance,
           row_number() OVER (PARTITION BY geography_location ORDER BY balance) AS k,
           count(*) OVER (PARTITION BY geography_location) AS n
    FROM r WHERE balance IS NOT NULL
), t AS (
    SELECT g.geography_location, v.name, CAST(g.n - 1 AS DECIMAL(20, 0)) * v.p AS pos
    FROM (SELECT DISTINCT geography_location, n FROM s) g,
         (VALUES ('p25', 0.25), ('median', 0.5), ('p75', 0.75)) v(name, p)
), q AS (
    SELECT t.geography_location, t.name,
           CAST(lo.balance + (hi.balance - lo.balance) * (t.pos - floor(t.pos)) AS DOUBLE) AS value
    FROM t
    JOIN s lo ON lo.geography_location = t.geography_location AND lo.k = floor(t.pos) + 1
    JOIN s hi ON hi.geography_location = t.geography_location AND hi.k = ceil(t.pos) + 1
)
SELECT geography_location,
       max(CASE WHEN name = 'p25' THEN value END) AS p25,
       max(CASE WHEN name = 'median' THEN value END) AS median,
       max(CASE WHEN name = 'p75' THEN value END) AS p75
FROM q GROUP BY geography_location
""")

CHURN_RATE_BY_BALANCE_RANGE_SQL = _exit_rates_sql(
    [(
        "CASE WHEN balance BETWEEN 0 AND 50000 THEN 'Very Low' "
        "WHEN balance > 50000 AND balance <= 100000 THEN 'Low' "
        "WHEN balance > 100000 AND balance <= 150000 THEN 'Medium' "
        "WHEN balance > 150000 AND balance <= 200000 THEN 'High' "
        "WHEN balance > 200000 THEN 'Very High' ELSE 'Unknown' END",
        "balance_range",
    )],
    "SELECT * FROM ch",
)

CHURN_RATE_BY_SALARY_BAND_SQL = _exit_rates_sql(
    [("CAST(floor(estimated_salary / 25000) * 25000 AS BIGINT)", "salary_band_start")], _CI_CH
)
