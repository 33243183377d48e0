"""Fragments shared by the DuckDB cross-check SQL."""


def half_up_div(numerator: str, denominator: str) -> str:
    """Exact ``numerator / denominator`` rounded half up to cents, for money numerators."""
    cents = f"CAST(({numerator}) * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + ({denominator})) // (2 * ({denominator})))"
            f" AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))")


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"
