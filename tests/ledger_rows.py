"""Building small ledgers and statement tables for hand-worked cases."""

from pyspark.sql import types as T

from vintage_ledger.model import LEDGER_SCHEMA, STATEMENT_SCHEMAS, FILINGS_SCHEMA


def ledger(spark, rows):
    """rows: (entity_id, fiscal_year, quarter, kind, name, fiscal_month, amount)."""
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def statement(spark, table, rows):
    return spark.createDataFrame(rows, STATEMENT_SCHEMAS[table])


def filings(spark, rows):
    """rows: (filing_id, entity_id, fiscal_year, quarter, submitted_at)."""
    full = [(*r, "csv", None, None) for r in rows]
    return spark.createDataFrame(full, FILINGS_SCHEMA)


def catalog(spark):
    from vintage_ledger.model import KIND_OF_TABLE, STATEMENT_LINES
    rows, order = [], 0
    for table, cols in STATEMENT_LINES.items():
        for c in cols:
            order += 1
            rows.append((c, KIND_OF_TABLE[table], c.replace("_", " ").title(),
                         c.startswith("total_"), order))
    schema = T.StructType([T.StructField("line_code", T.StringType()),
                           T.StructField("kind", T.StringType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("is_total", T.BooleanType()),
                           T.StructField("display_order", T.IntegerType())])
    return spark.createDataFrame(rows, schema)
