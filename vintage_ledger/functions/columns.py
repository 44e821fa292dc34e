"""Column references by attribute: ``C.fiscal_year`` is ``F.col("fiscal_year")``.

The Column is created when the attribute is read, inside a running job, so
modules can use the short form without a Spark session at import time.
"""

from pyspark.sql import Column, functions as F


class _Columns:
    def __getattr__(self, name: str) -> Column:
        if name.startswith("__"):
            raise AttributeError(name)
        return F.col(name)


C = _Columns()
