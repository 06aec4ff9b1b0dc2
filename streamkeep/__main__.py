"""Run one job over a folder of feed tables and write its result as Parquet.

    python -m streamkeep <job> <tables_dir> <output_dir>
    python -m streamkeep --list

``<job>`` is the name of a job function in ``streamkeep.plans`` (for example
``cdc_current_state`` or ``socket_word_count``). Submit it with ``spark-submit`` to run on
a cluster; the session's ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamkeep.plans import cdc_jobs, cell_jobs, history_jobs, log_jobs, progress_jobs, record_jobs, stream_jobs, text_jobs

MODULES = (cdc_jobs, cell_jobs, history_jobs, log_jobs, progress_jobs, record_jobs, stream_jobs, text_jobs)


def jobs() -> dict:
    """Every public job function of the plans: ``name -> function(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m streamkeep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in available:
        parser.print_help()
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"streamkeep-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
