"""Statement tables from reports that were only published as text documents.

A form feed starts each statement's page, whose title names the unit.  Its table comes in
parts, each with a heading of month names above one text line per statement line.  Errata at
the end print single cells again and replace what the pages before them say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..model import FISCAL_MONTH_NAMES, STATEMENT_KEYS, STATEMENT_LINES, STATEMENT_SCHEMAS
from .filings import VINTAGE

_MONTHS = "|".join(FISCAL_MONTH_NAMES)
#: A heading is an indented line of month names.
HEADING = rf"\n(?=[ \t]+(?:{_MONTHS})\b)"
AMOUNT = r"^(\([0-9][0-9,]*(\.[0-9]+)?\)|-?[0-9][0-9,]*(\.[0-9]+)?)$"


def amount(cell: Column, per_million: Column) -> Column:
    """A printed cell in millions: ``(56.7)`` is negative, ``-`` is zero, anything else NULL."""
    size = F.regexp_replace(cell, "[(),-]", "").cast("double") / per_million
    negative = cell.startswith("(") | cell.startswith("-")
    return F.when(cell == "-", F.lit(0.0)).when(cell.rlike(AMOUNT), F.when(negative, -size).otherwise(size))


def table_cells(documents: DataFrame) -> DataFrame:
    """Every table cell of every document, in the order of the text.

    Columns: the document's keys, ``title`` (the page's, in lower case), ``label`` (the line's name in
    lower case), ``heading`` (the column's), ``cell`` as printed, ``place`` (grows along the text) and
    ``amount`` in millions.
    """
    keys = ("filing_id", *VINTAGE)
    text = F.regexp_replace("report_text", "\r\n?", "\n")
    pages = documents.select(*keys, F.posexplode(F.split(text, "\f")).alias("page", "body"))
    title = F.lower(F.substring_index("body", "\n", 1))
    per_million = F.when(title.contains("(in thousands)"), 1000).when(title.contains("(in millions)"), 1)
    parts = (pages.withColumns({"title": title, "per_million": per_million}).where("per_million is not null")
             .select(*keys, "page", "title", "per_million", F.posexplode(F.split("body", HEADING)).alias("part", "rows"))
             .where("part > 0"))
    heading = F.split(F.trim(F.substring_index("rows", "\n", 1)), r"\s+")
    lines = (parts.select(*keys, "page", "title", "part", "per_million", heading.alias("heading"),
                          F.posexplode(F.split("rows", "\n")).alias("line", "row"))
             .where("line > 0").withColumn("words", F.split(F.trim("row"), r"\s+"))
             .where(F.size("words") > F.size("heading")))
    named = F.size("words") - F.size("heading")
    label = F.regexp_replace(F.array_join(F.slice("words", F.lit(1), named), " "), r"[\s.*]+$", "")
    cells = F.arrays_zip("heading", "cell")
    return (lines.withColumn("cell", F.slice("words", named + 1, F.size("heading")))
            .select(*keys, "title", F.struct("page", "part", "line").alias("place"), "per_million",
                    F.lower(label).alias("label"), F.explode(cells).alias("printed"))
            .select(*keys, "title", "label", "place", "printed.heading", "printed.cell",
                    amount(F.col("printed.cell"), F.col("per_million")).alias("amount")))


def printed_cells(documents: DataFrame) -> DataFrame:
    """The cells of :func:`table_cells` that stand for a calendar ``month`` (1-12)."""
    month = F.array_position(F.array(*map(F.lit, FISCAL_MONTH_NAMES)), F.col("heading"))
    return (table_cells(documents).withColumn("month", F.when(month > 0, (month + 5) % 12 + 1).cast("int"))
            .where("month is not null")
            .select("filing_id", *VINTAGE, "label", "month", "place", "amount"))


def source_report_parsing(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per report and calendar month, with every statement line in its own column.

    Lines are recognised by their catalog name, whatever their case, dot leaders or footnote
    marks; subtotals and notes are not in the catalog and drop out.  A line that a report leaves
    out, or prints as ``n/a``, is NULL.  A cell printed again later replaces the earlier one;
    totals stay as printed, so after errata they may differ from the sum of their lines.
    Documents delivered twice count once; those without text, or without a table, give no row.
    Amounts are in millions, whatever the page's unit.
    """
    # The catalog has one row for each line column of the statements: two dozen.
    lines = F.broadcast(catalog.select("line_code", F.lower("name").alias("label")))
    codes = [code for table in STATEMENT_LINES.values() for code in table]
    printed = F.struct("place", "amount")
    latest = (printed_cells(documents).join(lines, "label")
              .groupBy(*STATEMENT_KEYS, "line_code").agg(F.max(printed).alias("printed")))
    return latest.groupBy(*STATEMENT_KEYS).agg(
        *[F.max(F.when(F.col("line_code") == code, F.col("printed.amount"))).alias(code) for code in codes])


def parsed_statements(parsed: DataFrame) -> dict[str, DataFrame]:
    """The four wide statement tables of parsed reports, as the ledger reads them."""
    return {table: parsed.select(*STATEMENT_SCHEMAS[table].names) for table in STATEMENT_LINES}
