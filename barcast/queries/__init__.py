"""Entry points that run each job or report as ``query(spark, data_dir)`` on a folder of input tables.

Queries that write output use a new folder under ``spark.checkpoint.dir`` and return the data read
back from it. Where a result can be expressed in SQL, a constant next to the query holds an
independent DuckDB reference implementation, and the tests compare the two.
"""

import datetime as dt

# Default run time for queries: a Friday evening in Seoul.
RUN_TIME = dt.datetime(2026, 6, 26, 9, 0)
AS_OF = dt.date(2026, 6, 26)
AS_OF_SQL = f"DATE '{AS_OF}'"
