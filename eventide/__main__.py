"""Run one job from the command line.

    python -m eventide trips.commuter_routes /data/tables --output /shared/reports/commuters
    python -m eventide games.route_game_events /data/tables --show 20

The job is named ``<module>.<function>`` under ``eventide.jobs``; it is given
the session and the tables folder. With ``--output`` the result is landed as
Parquet (an existing output is refused unless ``--overwrite``); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from eventide.session import build_session
from eventide.sources.landing import write_parquet


def resolve(name: str):
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit("name a job as <module>.<function>, for example trips.commuter_routes")
    module = importlib.import_module(f"eventide.jobs.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or function_name.startswith("_") or not callable(job):
        raise SystemExit(f"no job {function_name} in eventide.jobs.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventide", description="Run one eventide job.")
    parser.add_argument("job", help="<module>.<function> under eventide.jobs")
    parser.add_argument("tables_dir", help="folder holding <name>.parquet input tables")
    parser.add_argument("--output", help="land the result as Parquet here")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not landing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.tables_dir)
    if args.output:
        write_parquet(result, args.output, "overwrite" if args.overwrite else "errorifexists")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
