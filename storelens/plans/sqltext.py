"""Pieces of DuckDB SQL shared by the reference queries that test the analyses.

Each analysis module keeps, beside its Spark code, a SQL statement stating what
the analysis returns over the raw tables (registered as views under their
names). These helpers spell the parts that repeat.
"""

from __future__ import annotations


def exact_round(num_units: str, den_units: str) -> str:
    """round(num / den, 2) half away from zero, exact, for whole-number operands.

    `num_units` must already be the numerator in hundredths of the result's unit
    relative to `den_units` (both HUGEINT-castable). NULL when den <= 0.
    """
    n = f"CAST({num_units} AS HUGEINT)"
    d = f"CAST({den_units} AS HUGEINT)"
    return (
        f"CASE WHEN {d} > 0 THEN CAST(CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) "
        f"AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END"
    )


def money_mean(total: str, count: str) -> str:
    """Exact mean of money values: round(total / count, 2)."""
    return exact_round(f"({total}) * 100", f"({count})")


def count_mean(total: str, count: str) -> str:
    """Exact mean of whole numbers: round(total / count, 2)."""
    return exact_round(f"({total}) * 100", f"({count})")


def money_percent(part: str, whole: str) -> str:
    """round(part * 100 / whole, 2) for money operands."""
    return exact_round(f"({part}) * 100 * 100 * 100", f"({whole}) * 100")


def count_percent(part: str, whole: str) -> str:
    """round(part * 100 / whole, 2) for counts."""
    return exact_round(f"({part}) * 100 * 100", f"({whole})")


# Customers after cleaning: defaults filled, every repeated customer id removed
# (rows with a NULL id stay). Used as a CTE named `cleaned`.
CLEANED_CUSTOMERS = """
cleaned AS (
  SELECT customer_id, first_name, last_name,
         coalesce(company, 'Not Available') AS company, address, city,
         coalesce(state, 'Not Available') AS state, country,
         coalesce(postal_code, 'N/A') AS postal_code,
         coalesce(phone, 'Not Available') AS phone,
         coalesce(fax, 'Not Available') AS fax, email, support_rep_id
  FROM store_customer
  WHERE customer_id IS NULL
     OR customer_id IN (SELECT customer_id FROM store_customer
                        WHERE customer_id IS NOT NULL
                        GROUP BY customer_id HAVING count(*) = 1)
)"""
