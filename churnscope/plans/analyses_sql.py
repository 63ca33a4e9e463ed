"""Plain DuckDB SQL stating the expected results of the churn analyses in :mod:`churnscope.plans.analyses`.

Each constant states, in plain SQL over the raw tables, what the Spark function of
the same name returns; tests run both and compare the rows.
"""

from __future__ import annotations

from churnscope.plans.sql_text import age_bracket, credit_range, credit_segment, pearson, ratio, units, with_cleaned

BALANCE_BY_REGION_SQL = with_cleaned(f"""
SELECT CAST(c.geography_id AS INTEGER) AS geography_id, g.geography_location,
       CAST(sum(ch.balance) AS DOUBLE) AS total_balance,
       {ratio('sum(ch.balance)', 'count(ch.balance)', 2, 2)} AS average_balance,
       CAST(max(ch.balance) AS DOUBLE) AS max_balance,
       CAST(min(ch.balance) AS DOUBLE) AS min_balance
FROM ci c
JOIN geographies g ON c.geography_id = g.geography_id
LEFT JOIN ch ON c.customer_id = ch.customer_id
GROUP BY c.geography_id, g.geography_location
""")

TOP_SALARIES_IN_QUARTER_SQL = with_cleaned("""
SELECT CAST(customer_id AS BIGINT) AS customer_id, surname, CAST(estimated_salary AS DOUBLE) AS highest_salary
FROM ci
WHERE quarter(bank_doj) = 4
ORDER BY estimated_salary DESC NULLS LAST, customer_id ASC, surname ASC NULLS FIRST
LIMIT 5
""")

AVG_PRODUCTS_CARDHOLDERS_SQL = with_cleaned(f"""
SELECT {ratio('sum(num_of_products)', 'count(num_of_products)', 4)} AS avg_num_product_with_creditcard
FROM ch WHERE has_cr_card = 1
""")

CHURN_RATE_BY_GENDER_SQL = with_cleaned(f"""
, latest AS (SELECT max(year(bank_doj)) AS y FROM ci)
SELECT gen.gender_category, {ratio('100 * sum(ch.exited)', 'count(*)', 4)} AS churn_rate
FROM ci c
JOIN gender gen ON c.gender_id = gen.gender_id
JOIN ch ON c.customer_id = ch.customer_id
WHERE year(c.bank_doj) = (SELECT y FROM latest)
GROUP BY gen.gender_category
""")

CREDIT_SCORE_BY_EXIT_SQL = with_cleaned(f"""
SELECT ex.exit_category, {ratio('sum(ch.credit_score)', 'count(ch.credit_score)', 4)} AS avg_credit_score
FROM ch JOIN exitcustomer ex ON ch.exited = ex.exit_id
GROUP BY ex.exit_category
""")

SALARY_BY_GENDER_ACTIVITY_SQL = with_cleaned(f"""
, means AS (
    SELECT gen.gender_category, ch.is_active_member AS flag,
           {units('sum(c.estimated_salary)', 'count(c.estimated_salary)', 0, 2)} AS mean_units
    FROM ch
    JOIN ci c ON ch.customer_id = c.customer_id
    JOIN gender gen ON c.gender_id = gen.gender_id
    GROUP BY gen.gender_category, ch.is_active_member
)
SELECT gender_category AS gender,
       string_agg(CAST(CAST(mean_units AS BIGINT) AS VARCHAR), ' , '
                  ORDER BY CASE WHEN flag = 1 THEN 0 WHEN flag = 0 THEN 1 WHEN flag IS NULL THEN 3 ELSE 2 END, flag)
           AS avg_salary_active_inactive
FROM means
GROUP BY gender_category
""")

EXIT_RATE_BY_CREDIT_SEGMENT_SQL = with_cleaned(f"""
SELECT {credit_segment('credit_score')} AS credit_score_segment,
       {credit_range('credit_score')} AS credit_score_range,
       {ratio('100 * sum(exited)', 'count(*)', 2)} AS exit_rate
FROM ch
GROUP BY 1, 2
""")

ACTIVE_LONG_TENURE_BY_REGION_SQL = with_cleaned("""
SELECT g.geography_location, CAST(sum(ch.is_active_member) AS BIGINT) AS total_active_customer
FROM ci c
JOIN ch ON c.customer_id = ch.customer_id
JOIN geographies g ON g.geography_id = c.geography_id
WHERE ch.tenure > 5
GROUP BY g.geography_location
""")

CHURN_BY_CREDIT_CARD_SQL = with_cleaned(f"""
SELECT cc.category,
       CAST(count(DISTINCT ch.customer_id) AS BIGINT) AS total_customer,
       CAST(sum(ch.exited) AS BIGINT) AS churned_customers,
       {ratio('100 * sum(ch.exited)', 'count(DISTINCT ch.customer_id)', 2)} AS churn_rate
FROM ch JOIN creditcard cc ON ch.has_cr_card = cc.credit_id
GROUP BY cc.category
""")

MOST_COMMON_PRODUCT_COUNT_SQL = with_cleaned("""
SELECT CAST(num_of_products AS INTEGER) AS num_of_products,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS num_customers
FROM ch WHERE exited = 1
GROUP BY num_of_products
ORDER BY num_customers DESC, num_of_products ASC NULLS FIRST
LIMIT 1
""")

JOINS_BY_YEAR_SQL = with_cleaned("""
SELECT CAST(year(bank_doj) AS INTEGER) AS year, CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customer
FROM ci GROUP BY 1
""")

JOINS_BY_MONTH_SQL = with_cleaned("""
SELECT CAST(month(bank_doj) AS INTEGER) AS month, CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customer
FROM ci GROUP BY 1
""")

JOINS_YEAR_MONTH_TOTALS_SQL = with_cleaned("""
SELECT DISTINCT CAST(year(bank_doj) AS INTEGER) AS year,
       CAST(month(bank_doj) AS INTEGER) AS month,
       CAST(count(customer_id) OVER (PARTITION BY month(bank_doj)) AS BIGINT) AS monthly_total_customer,
       CAST(count(customer_id) OVER (PARTITION BY year(bank_doj)) AS BIGINT) AS yearly_total_customer
FROM ci
""")

BALANCE_BY_PRODUCT_COUNT_SQL = with_cleaned(f"""
SELECT CAST(num_of_products AS INTEGER) AS num_of_products,
       {ratio('sum(balance)', 'count(balance)', 2, 2)} AS avg_balance,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS num_customers
FROM ch WHERE exited = 1
GROUP BY num_of_products
""")

INCOME_RANK_BY_REGION_GENDER_SQL = with_cleaned(f"""
SELECT g.geography_location, gen.gender_category AS gender,
       {ratio('sum(c.estimated_salary)', 'count(c.estimated_salary)', 2, 2)} AS avg_income,
       CAST(dense_rank() OVER (PARTITION BY g.geography_location
                               ORDER BY avg(c.estimated_salary) DESC NULLS LAST) AS INTEGER) AS gender_rank
FROM ci c
JOIN gender gen ON c.gender_id = gen.gender_id
JOIN geographies g ON c.geography_id = g.geography_id
GROUP BY g.geography_location, gen.gender_category
""")

TENURE_BY_AGE_BRACKET_SQL = with_cleaned(f"""
SELECT {age_bracket('c.age')} AS age_bracket,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS total_churn_customer,
       {ratio('sum(ch.tenure)', 'count(ch.tenure)', 4)} AS avg_tenure
FROM ci c JOIN ch ON ch.customer_id = c.customer_id
WHERE ch.exited = 1
GROUP BY 1
""")


def _correlation_sql(y: str, name: str, where: str = "") -> str:
    return with_cleaned(f"""
SELECT round({pearson('c.estimated_salary', y)}, 4) AS {name}
FROM ch JOIN ci c ON c.customer_id = ch.customer_id
{where}
""")


CORR_SALARY_BALANCE_ALL_SQL = _correlation_sql("ch.balance", "correlation_all_customers")
CORR_SALARY_BALANCE_CHURNED_SQL = _correlation_sql("ch.balance", "correlation_churned_customers", "WHERE ch.exited = 1")
CORR_SALARY_BALANCE_RETAINED_SQL = _correlation_sql(
    "ch.balance", "correlation_not_churned_customers", "WHERE ch.exited = 0"
)
CORR_SALARY_CREDIT_SCORE_SQL = _correlation_sql("ch.credit_score", "correlation_salary_credit_score")

CREDIT_SEGMENT_CHURN_RANK_SQL = with_cleaned(f"""
SELECT {credit_segment('credit_score')} AS credit_score_segment,
       {credit_range('credit_score')} AS credit_score_range,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS churned_customers,
       CAST(dense_rank() OVER (ORDER BY count(DISTINCT customer_id) DESC) AS INTEGER) AS credit_rank
FROM ch WHERE exited = 1
GROUP BY 1, 2
""")

AGE_BUCKETS_BELOW_AVG_CARDS_SQL = with_cleaned(f"""
, cards AS (
    SELECT {age_bracket('c.age')} AS age_bucket,
           CAST(sum(ch.has_cr_card) AS BIGINT) AS credit_card_count,
           CAST(count(DISTINCT c.customer_id) AS BIGINT) AS total_customers
    FROM ci c JOIN ch ON c.customer_id = ch.customer_id
    WHERE ch.has_cr_card = 1
    GROUP BY 1
), overall AS (SELECT sum(credit_card_count) AS total, count(*) AS n FROM cards)
SELECT cards.age_bucket, cards.credit_card_count, cards.total_customers,
       {ratio('overall.total', 'overall.n', 4)} AS avg_credit_card
FROM cards, overall
WHERE cards.credit_card_count * overall.n < overall.total
""")

LOCATION_CHURN_RANK_SQL = with_cleaned(f"""
SELECT g.geography_location,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS churned_customers,
       {ratio('sum(ch.balance)', 'count(ch.balance)', 2, 2)} AS avg_balance,
       CAST(dense_rank() OVER (ORDER BY count(DISTINCT c.customer_id) DESC,
                                        {ratio('sum(ch.balance)', 'count(ch.balance)', 2, 2)} DESC NULLS LAST)
            AS INTEGER) AS location_rank
FROM ci c
JOIN ch ON c.customer_id = ch.customer_id
JOIN geographies g ON c.geography_id = g.geography_id
WHERE ch.exited = 1
GROUP BY g.geography_location
""")

EXIT_CATEGORY_COUNTS_SQL = with_cleaned("""
SELECT CAST(exited AS INTEGER) AS exited,
       (SELECT e.exit_category FROM exitcustomer e WHERE e.exit_id = ch.exited) AS exit_category,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customer
FROM ch
GROUP BY exited
""")

SURNAME_SUFFIX_ACTIVITY_SQL = with_cleaned("""
SELECT CAST(c.customer_id AS BIGINT) AS customer_id, c.surname AS last_name, ac.active_category
FROM ci c
JOIN ch ON c.customer_id = ch.customer_id
JOIN ac ON ch.is_active_member = ac.active_id
WHERE suffix(lower(c.surname), 'on')
""")

BALANCE_AGE_SEGMENTS_SQL = with_cleaned("""
SELECT CASE WHEN ch.balance BETWEEN 0 AND 50000 THEN 'Very Low'
            WHEN ch.balance BETWEEN 50001 AND 100000 THEN 'Low'
            WHEN ch.balance BETWEEN 100001 AND 150000 THEN 'Medium'
            WHEN ch.balance BETWEEN 150001 AND 200000 THEN 'High'
            ELSE 'Very High' END AS balance_range,
       CASE WHEN c.age BETWEEN 18 AND 40 THEN 'Adult'
            WHEN ch.balance BETWEEN 41 AND 60 THEN 'Middle aged'
            ELSE 'Old' END AS age_bucket,
       CAST(count(DISTINCT ch.customer_id) AS BIGINT) AS number_of_customers
FROM ch JOIN ci c ON ch.customer_id = c.customer_id
GROUP BY 1, 2
""")

BALANCE_AGE_SEGMENTS_CORRECTED_SQL = with_cleaned("""
SELECT CASE WHEN ch.balance BETWEEN 0 AND 50000 THEN 'Very Low'
            WHEN ch.balance > 50000 AND ch.balance <= 100000 THEN 'Low'
            WHEN ch.balance > 100000 AND ch.balance <= 150000 THEN 'Medium'
            WHEN ch.balance > 150000 AND ch.balance <= 200000 THEN 'High'
            WHEN ch.balance > 200000 THEN 'Very High'
            ELSE 'Unknown' END AS balance_range,
       CASE WHEN c.age BETWEEN 18 AND 40 THEN 'Adult'
            WHEN c.age BETWEEN 41 AND 60 THEN 'Middle aged'
            WHEN c.age > 60 THEN 'Old'
            ELSE 'Unknown' END AS age_bucket,
       CAST(count(DISTINCT ch.customer_id) AS BIGINT) AS number_of_customers
FROM ch JOIN ci c ON ch.customer_id = c.customer_id
GROUP BY 1, 2
""")
