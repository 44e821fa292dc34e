"""Building the long vintage ledger from the wide statements.

For every statement row of a vintage's chosen filing and every line column
of that statement, the ledger holds one row:

    entity_id, fiscal_year, quarter, kind, name, fiscal_month, amount

Plan shape, per statement table: the rows are joined to the chosen filings on
``filing_id`` by a shuffled hash join that holds the chosen filings (see
``match_filings``), then grouped by (filing, month) to collapse
identical repeated deliveries and to detect two *different* rows for one
filing and month, which fails the job.  The grouping is satisfied by the
join's partitioning, so the build costs one shuffle of the statement rows.
The wide row is then unpivoted and the line catalog, a fixed table of one row
per statement column, is broadcast to name the lines.

Callers narrow the build to the statements (``kinds``) and line columns
(``lines``) they need, so that the Parquet scans read only those columns.
Filters on ``fiscal_year`` and ``quarter`` that a caller puts on the result are
pushed by Catalyst through the unpivot, the aggregate and the join into the
filings scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..functions.calendar import fiscal_month_of
from ..model import KIND_OF_TABLE, LEDGER_COLUMNS, STATEMENT_LINES, STATEMENT_TABLES
from .accruals import accrual_balance_load
from .filings import chosen_filings
from .store import read_ledger
from .tables import CashTables

_CONFLICT_MESSAGE = "two different {table} rows for one filing and month"


def match_filings(statement: DataFrame, filings: DataFrame, how: str = "inner",
                  tasks: int | None = None) -> DataFrame:
    """Statement rows joined to narrow rows of ``filings`` on filing_id.

    Only the filings' side may be held in memory.  Spark judges a table by its file size, and a
    statement of mostly equal amounts takes a hundredth of its memory on disk: left to that
    estimate, Spark would collect all its rows on the driver to broadcast them.  For the same
    reason a caller may set the number of ``tasks``, which Spark then keeps.
    """
    if tasks:
        statement, filings = (df.repartition(tasks, "filing_id") for df in (statement, filings))
    return statement.join(filings.hint("shuffle_hash"), "filing_id", how)


def collapse_statement_rows(rows: DataFrame, table: str, lines: Iterable[str],
                            keys: Iterable[str] = ()) -> DataFrame:
    """One row per (filing_id, month): identical copies merged, conflicts raise.

    The minimum and maximum of the whole delivered row, taken as a struct,
    are equal exactly when all copies are identical (NULL equals NULL and NaN
    equals NaN in struct comparison).  Otherwise the job fails rather than
    choosing.  ``keys`` are extra grouping columns that depend on filing_id
    only.  Output: filing_id, month, keys and the line columns, NaN as NULL.
    """
    lines = list(lines)
    row = F.struct("entity_id", "fiscal_year", "quarter", *lines)
    grouped = rows.groupBy("filing_id", "month", *keys).agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"))
    # A filter, unlike an output column, stays in the plan of every query on the rows.
    same = F.when(F.col("lo") == F.col("hi"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(_CONFLICT_MESSAGE.format(table=table) + ": filing "),
                               F.col("filing_id").cast("string"), F.lit(" month "),
                               F.col("month").cast("string"))).cast("boolean"))
    return grouped.where(same).select(
        "filing_id", "month", *keys,
        *[F.nanvl(F.col(f"lo.{c}"), F.lit(None).cast("double")).alias(c) for c in lines])


def _statement_months(statement: DataFrame, table: str, chosen: DataFrame, lines: list[str],
                      carry: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """One wide row per month of the chosen filings, its vintage columns taken from the filing."""
    vintage = chosen.select("filing_id", F.col("entity_id").alias("v_entity_id"),
                            F.col("fiscal_year").alias("v_fiscal_year"),
                            F.col("quarter").alias("v_quarter"), *carry)
    rows = match_filings(
        statement.select("filing_id", "entity_id", "fiscal_year", "quarter", "month", *lines)
        .where(F.col("month").between(1, 12)), vintage, tasks=tasks)
    return collapse_statement_rows(rows, table, lines,
                                   keys=("v_entity_id", "v_fiscal_year", "v_quarter", *carry))


def statement_ledger(statement: DataFrame, table: str, chosen: DataFrame, catalog: DataFrame,
                     lines: Iterable[str] | None = None, with_filing_id: bool = False,
                     carry: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Ledger rows of one statement table for the chosen filings.

    The vintage columns come from the filing, not from the statement row.
    ``carry`` names extra columns of ``chosen`` to keep on every output row; a
    filing listed twice with different ``carry`` values yields its rows twice.
    """
    lines = [c for c in STATEMENT_LINES[table] if lines is None or c in set(lines)]
    if not lines:
        raise ValueError(f"no line of {table} selected")
    wide = _statement_months(statement, table, chosen, lines, carry, tasks)
    long = wide.unpivot(["filing_id", "v_entity_id", "v_fiscal_year", "v_quarter", "month",
                         *carry],
                        lines, "line_code", "amount")
    # The catalog has one row per statement column; keeping only this
    # table's columns bounds the broadcast side by the declared schema.
    names = F.broadcast(catalog.where(F.col("line_code").isin(lines))
                        .select("line_code", "kind", "name"))
    out = [F.col("v_entity_id").alias("entity_id"), F.col("v_fiscal_year").alias("fiscal_year"),
           F.col("v_quarter").alias("quarter"), "kind", "name",
           fiscal_month_of(F.col("month")).alias("fiscal_month"), "amount"]
    if with_filing_id:
        out.append("filing_id")
    out.extend(carry)
    return long.join(names, "line_code").select(*out)


def tables_for(kinds: Iterable[str] | None) -> tuple[str, ...]:
    if kinds is None:
        return STATEMENT_TABLES
    kinds = set(kinds)
    unknown = kinds - set(KIND_OF_TABLE.values())
    if unknown:
        raise ValueError(f"unknown kinds {sorted(unknown)}")
    return tuple(t for t in STATEMENT_TABLES if KIND_OF_TABLE[t] in kinds)


def build_ledger(filings: DataFrame, statements: dict[str, DataFrame], catalog: DataFrame,
                 kinds: Iterable[str] | None = None, lines: Iterable[str] | None = None,
                 with_filing_id: bool = False, chosen: DataFrame | None = None,
                 carry: tuple[str, ...] = (), tasks: dict[str, int | None] | None = None) -> DataFrame:
    """The ledger over the given filings and statement tables.

    ``kinds`` restricts the statement tables read; ``lines`` restricts the line
    columns (statement column names).  Both only prune work: the rows kept are
    exactly the ledger rows of those kinds and lines.  ``chosen`` replaces the
    latest-filing choice (filing_id, entity_id, fiscal_year, quarter and the
    ``carry`` columns).  ``tasks`` sets into how many tasks a statement table is dealt.
    """
    if chosen is None:
        chosen = chosen_filings(filings)
    parts = []
    for table in tables_for(kinds):
        selected = None
        if lines is not None:
            selected = [c for c in STATEMENT_LINES[table] if c in set(lines)]
            if not selected:
                continue
        parts.append(statement_ledger(statements[table], table, chosen, catalog,
                                      selected, with_filing_id, carry, (tasks or {}).get(table)))
    if not parts:
        raise ValueError("the selection covers no statement line")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ledger_to_store(filings: DataFrame, statements: dict[str, DataFrame], catalog: DataFrame,
                    tasks: dict[str, int | None] | None = None) -> DataFrame:
    """The rows of ``build_ledger`` over the given statement tables, gathered by (fiscal_year, quarter).

    What is shuffled to gather them are the wide rows, each with its amounts in one array: they are
    a ninth as many as ledger rows and carry no line names.
    """
    chosen = chosen_filings(filings)
    codes = [c for table in statements for c in STATEMENT_LINES[table]]
    parts = []
    for table, statement in statements.items():
        lines = list(STATEMENT_LINES[table])
        parts.append(_statement_months(
            statement, table, chosen, lines, tasks=(tasks or {}).get(table)).select(
            F.col("v_entity_id").alias("entity_id"), F.col("v_fiscal_year").alias("fiscal_year"),
            F.col("v_quarter").alias("quarter"), fiscal_month_of(F.col("month")).alias("fiscal_month"),
            F.lit(codes.index(lines[0])).alias("first_line"), F.array(*lines).alias("amounts")))
    months = reduce(DataFrame.unionByName, parts).hint("rebalance", "fiscal_year", "quarter")
    place = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("line_code")) - 1
    names = F.broadcast(catalog.where(F.col("line_code").isin(codes))
                        .select(place.cast("int").alias("line"), "kind", "name"))
    return (months.select("*", F.posexplode("amounts").alias("place", "amount"))
            .withColumn("line", F.col("first_line") + F.col("place"))
            .join(names, "line").select(*LEDGER_COLUMNS))


class LedgerSource:
    """The ledger of one data folder, built on demand and narrowed per use."""

    def __init__(self, tables: CashTables):
        self.tables = tables

    @property
    def spark(self):
        return self.tables.spark

    def to_store(self) -> DataFrame:
        """The whole ledger, gathered for ``write_ledger``."""
        return ledger_to_store(self.tables.filings, self.tables.statements(), self.tables.line_catalog,
                               {t: self.tables.statement_tasks(t) for t in STATEMENT_TABLES})

    def accruals(self) -> DataFrame:
        """The loaded accrual balances (latest restatement per entity and year)."""
        return accrual_balance_load(self.tables.accrual_balances)

    def ledger(self, kinds: Iterable[str] | None = None, lines: Iterable[str] | None = None,
               filings: DataFrame | None = None, with_filing_id: bool = False) -> DataFrame:
        """Ledger rows of ``kinds`` and ``lines``; ``filings`` replaces the filings table."""
        tables = tables_for(kinds)
        return build_ledger(self.tables.filings if filings is None else filings,
                            {t: self.tables.statement(t) for t in tables},
                            self.tables.line_catalog, kinds, lines, with_filing_id,
                            tasks={t: self.tables.statement_tasks(t) for t in tables})


class StoredLedgerSource:
    """A ledger already stored by ``write_ledger``, serving the same reads.

    Kind filters become row-group filters and vintage filters prune the
    (fiscal_year, quarter) partitions.  ``lines`` only narrows work when the
    ledger is built from statements, so it is ignored here: every job picks
    its lines by name.  The files are listed once, when the source is made: make
    a new one to see vintages stored since.
    """

    def __init__(self, tables: CashTables, path: str):
        self.tables = tables
        self.stored = read_ledger(tables.spark, path)

    @property
    def spark(self):
        return self.tables.spark

    def accruals(self) -> DataFrame:
        return accrual_balance_load(self.tables.accrual_balances)

    def ledger(self, kinds: Iterable[str] | None = None, lines: Iterable[str] | None = None,
               filings: DataFrame | None = None, with_filing_id: bool = False) -> DataFrame:
        if filings is not None or with_filing_id:
            return LedgerSource(self.tables).ledger(kinds, lines, filings, with_filing_id)
        if kinds is None:
            return self.stored
        return self.stored.where(F.col("kind").isin(*kinds))


class AsOfYearsSource:
    """A ledger serving one plan for many as-of years of the same quarter.

    Every row is copied once for each as-of year it does not postdate, with
    ``entity_id`` replaced by the pair (entity id, as-of year) and the fiscal
    year shifted so that each as-of year lands on ``canonical_year``.  A
    report run at (canonical_year, Q) then computes every as-of year at once:
    its groupings and windows by entity keep the years apart, and its
    relative year arithmetic is unchanged.  The list of years, at most one
    per fiscal year, is a literal array each row explodes over; no join.
    """

    def __init__(self, base, years: Iterable[int], canonical_year: int):
        self.base = base
        self.years = sorted(set(years))
        self.canonical_year = canonical_year

    @property
    def spark(self):
        return self.base.spark

    def _expand(self, df: DataFrame) -> DataFrame:
        years = F.array(*[F.lit(y) for y in self.years])
        later = F.filter(years, lambda y: y >= F.col("fiscal_year"))
        return (df.withColumn("as_of_year", F.explode(later))
                .withColumn("entity_id", F.struct(F.col("entity_id").alias("id"),
                                                  F.col("as_of_year").alias("as_of_year")))
                .withColumn("fiscal_year", (F.col("fiscal_year") + F.lit(self.canonical_year)
                                            - F.col("as_of_year")).cast("int"))
                .drop("as_of_year"))

    def accruals(self) -> DataFrame:
        return self._expand(self.base.accruals())

    def ledger(self, kinds: Iterable[str] | None = None, lines: Iterable[str] | None = None,
               filings: DataFrame | None = None, with_filing_id: bool = False) -> DataFrame:
        return self._expand(self.base.ledger(kinds, lines, filings, with_filing_id))
