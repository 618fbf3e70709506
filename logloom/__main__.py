"""Run one job over a folder of tables and write its result as Parquet.

    python -m logloom <module>.<job> <tables_folder> <output_folder> [--job-folder FOLDER] [--master URL]

``<module>`` is one of the ``logloom.plans`` modules (``logs``, ``incidents``,
``events``, ``clustering``, ``classify``, ``tasks``, ``streams``, ``health``, ``fleet``, ``context``), for example
``incidents.assemble_incidents``.  A job that keeps state - one of ``streams``,
``tasks.repair_task_poll_job`` or ``health.error_list_job`` - goes on from its last run when it is
given the same job folder.
"""

from __future__ import annotations

import argparse
import importlib

from logloom.session import build_session

MODULES = ("logs", "incidents", "events", "clustering", "classify", "tasks", "streams", "health", "fleet", "context")


def resolve(name: str):
    """The job function named ``<module>.<job>``."""
    module, _, job = name.partition(".")
    if module not in MODULES or not job or job.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<job> with module in {MODULES}")
    fn = getattr(importlib.import_module(f"logloom.plans.{module}"), job, None)
    if not callable(fn):
        raise SystemExit(f"unknown job {name!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, e.g. incidents.assemble_incidents")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--job-folder", default=None, help="folder where the job keeps its state from run to run")
    parser.add_argument("--master", default=None, help="Spark master URL")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    options = {"job_folder": args.job_folder} if args.job_folder else {}
    job(spark, args.tables, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
