"""Shared pieces of the DuckDB SQL that states the expected results of the Spark jobs.

Each statement runs over the raw tables registered as views under their own
names, so it first restates the cleaning in SQL (``ci``, ``ch`` and ``ac``), then
computes its result with plain SQL. Rounded means and rates use the same exact
half-up integer rule as the Spark side, so both print identical doubles.
"""

from __future__ import annotations

CLEANED_CTES = r"""WITH ci AS (
    SELECT customer_id,
           replace(surname, '?', '') AS surname,
           age, gender_id, estimated_salary, geography_id,
           CASE WHEN regexp_full_match(trim(bank_doj, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(bank_doj, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%d/%m/%Y') AS DATE)
           END AS bank_doj
    FROM customerinfo
), ch AS (
    SELECT customer_id, credit_score, tenure, balance, num_of_products, has_cr_card,
           CASE WHEN exited = 1 AND is_active_member = 1 THEN 0 ELSE is_active_member END AS is_active_member,
           exited
    FROM churn
), ac AS (
    SELECT CAST(active_id AS INTEGER) AS active_id, active_category
    FROM activecustomer
    WHERE active_id IS DISTINCT FROM ''
)"""


def with_cleaned(rest: str) -> str:
    """A full query: the cleaning CTEs followed by ``rest`` (``, more AS (...) SELECT ...`` or ``SELECT ...``)."""
    return CLEANED_CTES + "\n" + rest.strip()


def units(num: str, den: str, places: int, num_scale: int = 0) -> str:
    """SQL for ``round(num / den, places) * 10**places`` as an exact half-up integer."""
    unscaled = f"CAST(({num}) * {10**num_scale} AS HUGEINT)" if num_scale else f"CAST(({num}) AS HUGEINT)"
    shift = places - num_scale
    if shift >= 0:
        a = f"({unscaled} * {10**shift})"
        b = f"CAST(({den}) AS HUGEINT)"
    else:
        a = unscaled
        b = f"(CAST(({den}) AS HUGEINT) * {10 ** (-shift)})"
    return f"(CASE WHEN ({den}) <> 0 THEN sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})) END)"


def ratio(num: str, den: str, places: int, num_scale: int = 0) -> str:
    """SQL for ``num / den`` rounded half up to ``places``, as a double."""
    return f"(CAST({units(num, den, places, num_scale)} AS DOUBLE) / CAST({10**places} AS DOUBLE))"


def pearson(x: str, y: str) -> str:
    """SQL for the Pearson correlation over complete pairs; null if fewer than two or constant."""
    xd, yd = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    sxx, syy, sxy = f"regr_sxx({yd}, {xd})", f"regr_syy({yd}, {xd})", f"regr_sxy({yd}, {xd})"
    return f"(CASE WHEN {sxx} * {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END)"


def credit_segment(s: str) -> str:
    return (
        f"CASE WHEN {s} >= 800 THEN 'Excellent' WHEN {s} BETWEEN 740 AND 800 THEN 'Very good' "
        f"WHEN {s} BETWEEN 670 AND 740 THEN 'Good' WHEN {s} BETWEEN 580 AND 670 THEN 'Fair' ELSE 'Poor' END"
    )


def credit_range(s: str) -> str:
    return (
        f"CASE WHEN {s} >= 800 THEN '>= 800 score' WHEN {s} BETWEEN 740 AND 800 THEN '740-799 score' "
        f"WHEN {s} BETWEEN 670 AND 740 THEN '670-739 score' WHEN {s} BETWEEN 580 AND 670 THEN '580-669 score' "
        f"ELSE '< 580 score' END"
    )


def age_bracket(a: str) -> str:
    return (
        f"CASE WHEN {a} BETWEEN 18 AND 30 THEN '18-30' WHEN {a} BETWEEN 30 AND 50 THEN '30-50' "
        f"WHEN {a} >= 50 THEN '50+' ELSE 'Unknown' END"
    )
