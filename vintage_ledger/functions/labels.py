"""Label columns: vintage tags and money labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_tag(fiscal_year) -> Column:
    """'FY' and the last two digits of the fiscal year: FY08."""
    return F.format_string("FY%02d", _col(fiscal_year) % 100)


def vintage_tag(fiscal_year, quarter) -> Column:
    """Year tag, a space, 'Q' and the quarter: FY20 Q2."""
    return F.concat(year_tag(fiscal_year), F.lit(" Q"), _col(quarter).cast("string"))


def prior_year(fiscal_year, quarter) -> Column:
    """Fiscal year of the preceding report (Q1 is preceded by last year's Q4)."""
    return F.when(_col(quarter) == 1, _col(fiscal_year) - 1).otherwise(_col(fiscal_year))


def prior_quarter(quarter) -> Column:
    return F.when(_col(quarter) == 1, F.lit(4)).otherwise(_col(quarter) - 1)


def vintage_labels(vintages: DataFrame) -> DataFrame:
    """Tags of each distinct (fiscal_year, quarter) and of its preceding report."""
    v = vintages.select("fiscal_year", "quarter").distinct()
    py, pq = prior_year("fiscal_year", "quarter"), prior_quarter("quarter")
    return v.select(
        "fiscal_year", "quarter",
        year_tag("fiscal_year").alias("year_tag"),
        vintage_tag("fiscal_year", "quarter").alias("vintage_tag"),
        py.alias("prior_fiscal_year"), pq.alias("prior_quarter"),
        vintage_tag(py, pq).alias("prior_tag"))


def money_label(amount, decimals: int = 0, plus_sign: bool = False, suffix: str = "M") -> Column:
    """Money label such as -$1,234M.

    The sign comes from the unrounded amount: '-$' when negative, otherwise
    '+$' when ``plus_sign`` and the amount is nonzero, else '$'.  The absolute
    value is rounded to ``decimals`` places from the exact double (halves to
    even) with comma thousands separators.  NULL gives NULL.
    """
    x = _col(amount).cast("double")
    if plus_sign:
        sign = F.when(x < 0, "-$").when(x != 0, "+$").otherwise("$")
    else:
        sign = F.when(x < 0, "-$").otherwise("$")
    return F.concat(sign, F.format_number(F.abs(x), decimals), F.lit(suffix))


def money_label_billions(amount, decimals: int = 0, plus_sign: bool = False, suffix: str = "M") -> Column:
    """Millions label below 1000; from 1000 up, billions with one decimal: $1.2B."""
    x = _col(amount).cast("double")
    return F.when(x < 1000, money_label(x, decimals, plus_sign, suffix)).otherwise(
        money_label(x / 1000, 1, plus_sign, "B"))


def with_currency_labels(ledger: DataFrame, decimals: int = 0,
                         plus_sign: bool = False, suffix: str = "M") -> DataFrame:
    """Ledger key plus the money label and the billions form of every amount.

    ``suffix`` follows amounts in millions; the billions form ends in B from 1000 up.
    """
    return ledger.select(
        "entity_id", "fiscal_year", "quarter", "kind", "name", "fiscal_month",
        money_label("amount", decimals, plus_sign, suffix).alias("amount_label"),
        money_label_billions("amount", decimals, plus_sign, suffix).alias("label_b"))
