"""Plain DuckDB SQL stating the expected results of the exact parts of :mod:`churnscope.plans.estimates`."""

from __future__ import annotations

from churnscope.plans.sql_text import with_cleaned

# Nearest-rank balance percentiles per region over every customer-account pair: the
# smallest balance with at least ceil(p * n) of the region's n pairs at or below it.
APPROX_BALANCE_QUANTILES_BY_REGION_SQL = with_cleaned("""
, r AS (
    SELECT g.geography_location, ch.balance
    FROM ci c JOIN ch ON c.customer_id = ch.customer_id JOIN geographies g ON c.geography_id = g.geography_id
    WHERE ch.balance IS NOT NULL
), v AS (
    SELECT geography_location, balance, count(*) AS rows FROM r GROUP BY 1, 2
), s AS (
    SELECT geography_location, balance,
           sum(rows) OVER (PARTITION BY geography_location ORDER BY balance) AS upto,
           sum(rows) OVER (PARTITION BY geography_location) AS n
    FROM v
), q AS (
    SELECT s.geography_location, p.name, min(s.balance) AS value
    FROM s, (VALUES ('p10', 0.1), ('p25', 0.25), ('p50', 0.5), ('p75', 0.75), ('p90', 0.9)) p(name, frac)
    WHERE s.upto >= greatest(1, ceil(CAST(s.n AS DECIMAL(20, 0)) * p.frac))
    GROUP BY 1, 2
)
SELECT geography_location,
       max(CASE WHEN name = 'p10' THEN value END) AS p10,
       max(CASE WHEN name = 'p25' THEN value END) AS p25,
       max(CASE WHEN name = 'p50' THEN value END) AS p50,
       max(CASE WHEN name = 'p75' THEN value END) AS p75,
       max(CASE WHEN name = 'p90' THEN value END) AS p90
FROM q GROUP BY geography_location
""")

#: The exact numbers, which the estimates must meet within 5%.
CUSTOMERS_BY_MONTH_SQL = """
WITH seen AS (SELECT DISTINCT CAST(date_trunc('month', delivered_at) AS DATE) AS month, customer_id FROM account_snapshots)
SELECT m.month, count(DISTINCT s.customer_id) FILTER (s.month = m.month) AS customers, count(DISTINCT s.customer_id) AS year_customers
FROM (SELECT DISTINCT month FROM seen) m JOIN seen s ON s.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY 1 ORDER BY 1
"""
