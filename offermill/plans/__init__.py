"""Jobs and reports, each defined as a function of `(spark, data_dir)` over a snapshot directory.

The snapshot is read-only. Jobs that write output use their own warehouse or directory under
`spark.checkpoint.dir` and return the data read back from it. Each module has a matching `*_sql`
module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

from datetime import datetime

# Snapshot timestamp (UTC), used as the default current time in every plan.
SNAPSHOT_TIME = datetime(2026, 3, 6, 20, 0)
