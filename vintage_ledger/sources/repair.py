"""Month cells that a published report prints as ``n/a``, recovered from the sums around them.

A statement's page prints the same money several times: by month, by line and as totals.  Where a
sum has a single unknown cell, the others tell what it is, and a cell found so may leave another
sum with a single unknown one.  A page is a small grid, so each is settled by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..model import (CONSOLIDATED_CASH, FISCAL_MONTH_NAMES, FUND_BALANCE, TOTAL_NAME_OF_KIND)
from .documents import table_cells
from .filings import VINTAGE

_MISSING = "n/a"
#: Columns of a page's grid: the fiscal months, then the year's total.
COLUMNS = (*FISCAL_MONTH_NAMES, "Total")
#: Pages that are held as Python objects at once; each may have some hundred cells.
PAGES = 100
SUM_OF_KIND = {**TOTAL_NAME_OF_KIND, FUND_BALANCE: CONSOLIDATED_CASH}


def page_sums(kind: str, lines: list[str]) -> list[tuple[tuple[str, int], list[tuple[str, int]]]]:
    """Cells (line, column) of a page that are the sum of others, with those others."""
    flows, whole = kind in TOTAL_NAME_OF_KIND, SUM_OF_KIND.get(kind)
    year = len(COLUMNS) - 1
    sums = [((line, year), [(line, c) for c in range(year)]) for line in lines if flows]
    if whole in lines:
        sums += [((whole, c), [(line, c) for line in lines if line != whole])
                 for c in range(year + flows)]
    return sums


def settle(cells: dict[tuple[str, int], int | None], sums: list) -> dict[tuple[str, int], int]:
    """Values of the unknown (None) cells that sums settle, in turns until no more are found.

    A sum with a cell that isn't printed tells nothing.  A cell for which two sums of one turn
    disagree stays unknown for good.
    """
    known = {cell: value for cell, value in cells.items() if value is not None}
    sums = [(whole, parts) for whole, parts in sums if all(c in cells for c in (whole, *parts))]
    found, disputed = {}, set()
    while True:
        told: dict[tuple[str, int], set[int]] = {}
        for whole, parts in sums:
            unknown = [c for c in (whole, *parts) if c not in known]
            if len(unknown) == 1:
                rest = sum(known[c] for c in parts if c in known)
                told.setdefault(unknown[0], set()).add(rest if unknown[0] == whole else known[whole] - rest)
        disputed |= {cell for cell, values in told.items() if len(values) > 1}
        fresh = {cell: min(values) for cell, values in told.items() if cell not in disputed}
        if not fresh:
            return found
        found |= fresh
        known |= fresh


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each missing month cell of each page; amounts in units of a thousandth."""
    for batch in (b.slice(start, PAGES) for b in batches for start in range(0, b.num_rows, PAGES)):
        rows = []
        for page in batch.to_pylist():
            cells = {(c["name"], c["place"]): c["amount"] for c in page["cells"]}
            # A line without any number is one that the entity lacks.
            lines = list(dict.fromkeys(name for (name, _), value in cells.items() if value is not None))
            cells = {cell: value for cell, value in cells.items() if cell[0] in lines}
            found = settle(cells, page_sums(page["kind"], lines))
            rows += [{"filing_id": page["filing_id"], **{v: page[v] for v in VINTAGE}, "kind": page["kind"],
                      "name": c["name"], "fiscal_month": c["place"] + 1, "settled": found.get((c["name"], c["place"]))}
                     for c in page["cells"] if c["missing"] and c["name"] in lines and c["place"] < 12]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("filing_id", pa.int64()), ("entity_id", pa.int64()), ("fiscal_year", pa.int32()), ("quarter", pa.int32()),
             ("kind", pa.string()), ("name", pa.string()), ("fiscal_month", pa.int32()), ("settled", pa.int64())]))


def missing_cell_repair(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each month cell that a statement page prints as ``n/a``, with its recovered amount.

    Sums: a receipts or disbursements line's Total over its months; the two total lines over their
    kind's other lines, in each month and in the Total column; Consolidated Cash over the other
    funds.  ``amount`` (millions) is NULL where none of them settles the cell or two disagree.  An
    erratum that prints the cell again has the last word, and changes no other cell.  A line without
    any printed number gives no rows.  Documents delivered twice count once.
    """
    lines = F.broadcast(catalog.select("kind", "name", F.lower("name").alias("label")))
    place = F.array_position(F.array(*map(F.lit, COLUMNS)), F.col("heading")).cast("int") - 1
    cells = (table_cells(documents).join(lines, "label").withColumns(
        {"column": place, "erratum": F.col("title").startswith("errat")}).where("column >= 0"))
    keys = ("filing_id", *VINTAGE, "kind", "name", "column")
    printed = F.struct("place", "amount", (F.lower("cell") == _MISSING).alias("missing"))
    cells = cells.groupBy(*keys).agg(
        F.min(F.when(~F.col("erratum"), printed)).alias("printed"),
        F.max(F.when(F.col("erratum") & F.col("amount").isNotNull(), F.struct("place", "amount"))).alias("again"))
    # Whole thousandths of a million add up exactly.
    cell = F.struct("name", F.col("column").alias("place"), "printed.missing",
                    F.round(F.col("printed.amount") * 1000).cast("long").alias("amount"))
    pages = (cells.where("printed is not null").groupBy("filing_id", *VINTAGE, "kind")
             .agg(F.sort_array(F.collect_list(cell)).alias("cells")).where("exists(cells, c -> c.missing)"))
    repaired = pages.mapInArrow(
        _repair, "filing_id long, entity_id long, fiscal_year int, quarter int, kind string, name string, "
                 "fiscal_month int, settled long")
    errata = (cells.where("again is not null and column < 12")
              .select("filing_id", "kind", "name", (F.col("column") + 1).alias("fiscal_month"), "again.amount"))
    return repaired.join(errata, ["filing_id", "kind", "name", "fiscal_month"], "left").select(
        "filing_id", *VINTAGE, "kind", "name", "fiscal_month",
        F.coalesce("amount", F.col("settled") / 1000).alias("amount"))
