"""The approximate revision quantiles against exact quantiles of the same values."""

import os

import numpy as np

from compare import duckdb_rows
from vintage_ledger import jobs
from vintage_ledger.sources.ledger_sql import with_ledger

EXACT_VALUES_SQL = with_ledger("""
, t AS (SELECT entity_id, name, fiscal_year, quarter, coalesce(sum(amount), 0) AS t
        FROM ledger WHERE name IN ('Total Cash Receipts', 'Total Disbursements')
        GROUP BY ALL)
SELECT c.name, c.quarter, (c.t - p.t) / abs(p.t) AS value
FROM t c JOIN t p ON p.entity_id = c.entity_id AND p.name = c.name
                 AND p.fiscal_year = c.fiscal_year AND p.quarter = c.quarter - 1
WHERE c.quarter BETWEEN 2 AND 4 AND p.t <> 0""")


def test_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = jobs.revision_size_quantiles(spark, data_dir).toPandas()
    values = duckdb_rows(EXACT_VALUES_SQL, data_dir)
    assert len(got) == 6
    for row in got.itertuples():
        v = np.sort(values[(values.name == row.name) & (values.quarter == row.quarter)].value)
        assert row.value_count == len(v)
        n = len(v)
        for p, q in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo = v[max(0, int(np.floor((p - 0.01) * n)) - 1)]
            hi = v[min(n - 1, int(np.ceil((p + 0.01) * n)))]
            assert lo <= q <= hi, (row.name, row.quarter, p, q, lo, hi)
