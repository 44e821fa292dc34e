"""Data model of quarterly cash reports.

A *vintage* is one report: (entity_id, fiscal_year, quarter).  After each
quarter an entity files all twelve months of the fiscal year; fiscal months
1 .. 3*quarter are actuals and the rest projections, and the Q4 vintage is the
final report of the year.  Fiscal years run July to June and are named for the
year in which they end, so fiscal month 1 is July and 12 is June.

The *ledger* is the long form of the four wide statements: one row per
vintage, line and fiscal month, built from each vintage's latest filing.  Its
size per entity is bounded by (fiscal years x 4 quarters x 12 months x line
columns), which is what makes per-entity windows over ledger-level data safe
even for an entity that resubmits its statements very often: resubmissions
are resolved to one filing per vintage before any per-entity step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Ledger kinds, as they appear in the line catalog.
REVENUE = "Revenue"
SPENDING = "Spending"
BALANCE_SHEET = "Balance Sheet"
FUND_BALANCE = "Fund Balance"
FLOW_KINDS = (REVENUE, SPENDING)
STOCK_KINDS = (BALANCE_SHEET, FUND_BALANCE)

# Display names of the lines the reports single out.
TOTAL_RECEIPTS = "Total Cash Receipts"
TOTAL_DISBURSEMENTS = "Total Disbursements"
TOTAL_NAME_OF_KIND = {REVENUE: TOTAL_RECEIPTS, SPENDING: TOTAL_DISBURSEMENTS}
TRAN = "TRAN"
GENERAL_FUND = "General Fund"
GRANTS_FUND = "Grants Fund"
CAPITAL_FUNDS = "Total Capital Funds"
CONSOLIDATED_CASH = "Consolidated Cash"

# The four main funds in the order the balance reports list them.
MAIN_FUNDS = (GENERAL_FUND, GRANTS_FUND, CAPITAL_FUNDS, CONSOLIDATED_CASH)
# Fund order of the fund-by-month revision matrix.
REVISION_MATRIX_FUNDS = (CAPITAL_FUNDS, GRANTS_FUND, GENERAL_FUND, CONSOLIDATED_CASH)
# Wide column of each main fund in the balance-by-quarter table.
FUND_COLUMNS = {
    GENERAL_FUND: "general_fund",
    GRANTS_FUND: "grants_fund",
    CAPITAL_FUNDS: "total_capital_funds",
    CONSOLIDATED_CASH: "consolidated_cash",
}

# Three-letter month names in fiscal order, July first.
FISCAL_MONTH_NAMES = ("Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
                      "Jan", "Feb", "Mar", "Apr", "May", "Jun")
# Suffixes of the twelve monthly columns of the revision matrices.
MONTH_SUFFIXES = tuple(m.lower() for m in FISCAL_MONTH_NAMES)

# Key columns every statement row carries.
STATEMENT_KEYS = ("filing_id", "entity_id", "fiscal_year", "quarter", "month")

# Line columns of each wide statement table, in file order.
STATEMENT_LINES = {
    "receipts": ("property_tax", "wage_tax", "business_tax", "sales_tax", "other_taxes",
                 "fees_and_charges", "other_governments", "interfund_transfers",
                 "total_cash_receipts"),
    "disbursements": ("personal_services", "employee_benefits", "purchased_services",
                      "materials_supplies", "debt_service", "grants_indemnities",
                      "other_disbursements", "total_disbursements"),
    "balance_sheet": ("tran", "other_short_term_debt"),
    "fund_balances": ("general_fund", "grants_fund", "total_capital_funds",
                      "consolidated_cash", "other_funds"),
}
STATEMENT_TABLES = tuple(STATEMENT_LINES)
# The ledger kind each statement table holds.
KIND_OF_TABLE = {
    "receipts": REVENUE,
    "disbursements": SPENDING,
    "balance_sheet": BALANCE_SHEET,
    "fund_balances": FUND_BALANCE,
}
TABLE_OF_KIND = {kind: table for table, kind in KIND_OF_TABLE.items()}

# Statement columns of the lines several reports read, so that scans can be
# narrowed to them.  The display names still come from the line catalog.
LINE_CODE = {
    TOTAL_RECEIPTS: "total_cash_receipts",
    TOTAL_DISBURSEMENTS: "total_disbursements",
    TRAN: "tran",
    GENERAL_FUND: "general_fund",
    GRANTS_FUND: "grants_fund",
    CAPITAL_FUNDS: "total_capital_funds",
    CONSOLIDATED_CASH: "consolidated_cash",
}


def _statement_schema(table: str) -> T.StructType:
    fields = [
        T.StructField("filing_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in STATEMENT_LINES[table]]
    return T.StructType(fields)


STATEMENT_SCHEMAS = {t: _statement_schema(t) for t in STATEMENT_TABLES}

FILINGS_SCHEMA = T.StructType([
    T.StructField("filing_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("source_format", T.StringType()),
    T.StructField("preparer", T.StringType()),
    T.StructField("notes", T.StringType()),
])

ENTITIES_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("population", T.LongType()),
])

ACCRUAL_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("accrual_balance", T.DoubleType()),
    T.StructField("audited_at", T.TimestampNTZType()),
])

LINE_CATALOG_SCHEMA = T.StructType([
    T.StructField("line_code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_total", T.BooleanType()),
    T.StructField("display_order", T.IntegerType()),
])

REPORT_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("filing_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("report_text", T.StringType()),
])

TABLE_SCHEMAS = {
    "report_documents": REPORT_DOCUMENTS_SCHEMA,
    "filings": FILINGS_SCHEMA,
    "entities": ENTITIES_SCHEMA,
    "accrual_balances": ACCRUAL_SCHEMA,
    "line_catalog": LINE_CATALOG_SCHEMA,
    **STATEMENT_SCHEMAS,
}

LEDGER_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fiscal_month", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
])
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)
LEDGER_KEY = ("entity_id", "fiscal_year", "quarter", "kind", "name", "fiscal_month")


@dataclass(frozen=True, order=True)
class AsOf:
    """The report vintage an analysis is run for: fiscal year and quarter."""

    year: int
    quarter: int

    def __post_init__(self) -> None:
        if self.quarter not in (1, 2, 3, 4):
            raise ValueError(f"quarter must be 1-4, got {self.quarter}")

    @property
    def prior(self) -> "AsOf":
        """The preceding report: the previous quarter, or last year's Q4 after Q1."""
        if self.quarter == 1:
            return AsOf(self.year - 1, 4)
        return AsOf(self.year, self.quarter - 1)

    @property
    def last_year_final(self) -> "AsOf":
        """Last fiscal year's final (Q4) report."""
        return AsOf(self.year - 1, 4)

    @property
    def last_actual_month(self) -> int:
        """Fiscal month that closes the quarter: the last actual month."""
        return 3 * self.quarter


DEFAULT_AS_OF = AsOf(2026, 2)
DEFAULT_YEAR_END_AS_OF = AsOf(2026, 4)


def as_of(value) -> AsOf:
    """Accept an AsOf or a (year, quarter) pair."""
    if isinstance(value, AsOf):
        return value
    year, quarter = value
    return AsOf(int(year), int(quarter))
