"""Reading the source tables from headed CSV gives the same ledger as from Parquet.

The CSV files are written with microsecond timestamps: submission times
decide which filing a vintage uses, so they must not be truncated.
"""

import os

from compare import assert_same_rows
from vintage_ledger.model import LEDGER_KEY, TABLE_SCHEMAS
from vintage_ledger.sources.ledger import LedgerSource
from vintage_ledger.sources.tables import CashTables, read_table


def test_csv_round_trip_gives_the_same_ledger(spark, data_root, tmp_path):
    parquet_dir = os.path.join(data_root, "sf0.001")
    csv_dir = str(tmp_path / "csv")
    for name in TABLE_SCHEMAS:
        (read_table(spark, parquet_dir, name).write.option("header", True)
         .option("nanValue", "NaN").option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
         .csv(os.path.join(csv_dir, f"{name}.csv")))
    from_csv = LedgerSource(CashTables(spark, csv_dir, fmt="csv")).ledger().toPandas()
    from_parquet = LedgerSource(CashTables(spark, parquet_dir)).ledger().toPandas()
    assert len(from_csv) > 0
    assert_same_rows(from_csv, from_parquet, list(LEDGER_KEY))
    filings_csv = read_table(spark, csv_dir, "filings", "csv").toPandas()
    filings_parquet = read_table(spark, parquet_dir, "filings").toPandas()
    assert filings_parquet.notes.dropna().str.contains("\n").any()
    assert_same_rows(filings_csv.drop_duplicates(), filings_parquet.drop_duplicates(),
                     ["filing_id"])
