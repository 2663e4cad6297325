"""DuckDB SQL equivalents of the statistical models that have a closed-form solution."""

from starmill.jobs.marts_sql import ORDER_LINES

RETURN_RISK_MODEL = """
WITH labelled AS (
    SELECT *, l_returnflag = 'R' AS returned, l_receiptdate >= DATE '2024-12-01' AS scored,
           {'mode': l_shipmode, 'rate': l_discount, 'late': l_receiptdate > l_commitdate} AS cell
    FROM src_lineitem WHERE l_receiptdate IS NOT NULL AND l_returnflag IN ('R', 'A')),
cells AS (
    SELECT cell, count(*) AS lines, count(*) FILTER (returned) AS returned_lines
    FROM labelled WHERE NOT scored GROUP BY cell)
SELECT l_orderkey AS order_key, l_linenumber AS line_number, returned,
       if(overall > 0 AND overall < 1,
          (coalesce(returned_lines, 0) + 10 * overall) / (coalesce(lines, 0) + 10),
          0.5) AS return_probability
FROM (SELECT *, (SELECT avg(CAST(returned AS INTEGER)) FROM labelled WHERE NOT scored) AS overall
      FROM labelled WHERE scored)
LEFT JOIN cells USING (cell)"""

REVENUE_EXPECTED_RANGE = f"""
WITH days AS (
    SELECT o_orderdate AS order_date, sum(net) AS revenue, dayofweek(o_orderdate) AS weekday,
           o_orderdate - DATE '2023-01-01' AS x
    FROM ({ORDER_LINES}) WHERE o_orderdate >= DATE '2023-01-01'
    GROUP BY o_orderdate HAVING revenue > 0),
trends AS (
    SELECT weekday, regr_slope(ln(revenue), x) AS slope, regr_intercept(ln(revenue), x) AS base
    FROM days GROUP BY weekday HAVING count(*) >= 3),
fitted AS (
    SELECT *, base + slope * x AS fit, ln(revenue) - fit AS residual
    FROM days JOIN trends USING (weekday))
SELECT order_date, revenue, exp(fit) AS expected_revenue, exp(fit - 3 * s) AS lower_limit,
       exp(fit + 3 * s) AS upper_limit, abs(residual) > greatest(3 * s, 0.000001) AS unusual
FROM (SELECT *, sqrt(avg(residual * residual) OVER (PARTITION BY weekday)) AS s FROM fitted)"""
