"""Command line: ``querylake-load catalog schema table mode backfill_period reset``.

Six positional arguments are required; with fewer the program prints its usage and exits
with status 1 before touching anything.  Settings are validated before any read.  Records
are read from a landing folder (``--landing``, or the ``landing_dir`` argument when called
from Python).
"""

from __future__ import annotations

import sys

USAGE = "usage: querylake-load catalog schema table pipeline_mode backfill_period reset"


def main(argv=None, spark=None, landing_dir: str | None = None, clock=None,
         schema_location: str | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if "--landing" in args:
        i = args.index("--landing")
        landing_dir = args[i + 1]
        del args[i:i + 2]
    if len(args) < 6:
        print(USAGE)
        raise SystemExit(1)
    from querylake.plans.settings import InvalidSettings, LoaderSettings

    catalog, schema, table, mode, period, reset = args[:6]
    try:
        settings = LoaderSettings(catalog, schema, table, pipeline_mode=mode,
                                  backfill_period=period, reset=reset, as_of=clock).validate()
    except InvalidSettings as e:
        print(f"invalid settings: {e.reason}")
        raise SystemExit(2)
    if landing_dir is None:
        print("a landing folder is required (--landing PATH)")
        raise SystemExit(2)
    from pyspark.sql import SparkSession

    from querylake.plans import jobs
    from querylake.plans.loader import QueryHistoryLoader

    spark = spark or SparkSession.builder.getOrCreate()
    loader = QueryHistoryLoader(spark, settings, jobs.landing(spark, landing_dir),
                                schema_location=schema_location)
    if settings.pipeline_mode == "triggered":
        loader.run()
    else:
        from querylake.streaming.continuous import continuous_ingest

        continuous_ingest(spark, settings, landing_dir + "/history_feed",
                          landing_dir + "/fetches.parquet").awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
