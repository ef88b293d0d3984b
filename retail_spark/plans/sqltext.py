"""Text pieces for the DuckDB reference SQL kept beside each job.

DuckDB divides decimals as doubles, so reference ratios are computed on whole
cents and rounded half away from zero with integer arithmetic.
"""


def cents(expr: str) -> str:
    """A money expression as whole cents (HUGEINT)."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def round_ratio(num: str, den: str) -> str:
    """SQL for round_half_away(num / den) on integer expressions, NULL on a zero or NULL divisor."""
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def hundredths(expr: str) -> str:
    """An integer count of hundredths as DECIMAL(18,2)."""
    return f"CAST(CAST(({expr}) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def money_ratio(num_money: str, den_count: str) -> str:
    """round(money / count, 2) as DECIMAL(18,2)."""
    return hundredths(round_ratio(cents(num_money), f"CAST(({den_count}) AS HUGEINT)"))


def percent_ratio(num_money: str, den_money: str) -> str:
    """round(100 * money / money, 2) as DECIMAL(18,2)."""
    return hundredths(round_ratio(f"{cents(num_money)} * 10000", cents(den_money)))


def count_percent(num_count: str, den_count: str) -> str:
    """round(100 * count / count, 2) as DECIMAL(18,2)."""
    return hundredths(round_ratio(f"CAST(({num_count}) AS HUGEINT) * 10000", f"CAST(({den_count}) AS HUGEINT)"))


# Current orders (latest updated_at per order_id) and distinct lines and products, shared by the fact SQL.
CURRENT_ORDERS_CTE = """current_o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS _rn FROM order_headers)
  WHERE _rn = 1)"""

FACT_CTE = CURRENT_ORDERS_CTE + """,
lines AS (SELECT DISTINCT * FROM order_items),
prods AS (SELECT DISTINCT * FROM products),
fact AS (
  SELECT l.order_item_id AS sales_key, o.order_id, o.customer_id, l.product_id,
         CAST(o.order_date AS DATE) AS date_key, o.status AS order_status, o.payment_method,
         l.quantity, l.unit_price, l.discount,
         CAST(l.unit_price - l.discount AS DECIMAL(18,2)) AS discounted_price,
         l.line_total AS gross_amount,
         CAST(p.cost * l.quantity AS DECIMAL(18,2)) AS cost_amount,
         CAST(l.line_total - p.cost * l.quantity AS DECIMAL(18,2)) AS profit_amount,
         o.order_date, o.created_at
  FROM lines l JOIN current_o o ON l.order_id = o.order_id JOIN prods p ON l.product_id = p.product_id)"""
