"""Run one job from the command line.

    python -m recordflow traffic.traffic_totals /data/tables --out /data/out/totals
    spark-submit --py-files recordflow.zip recordflow/__main__.py traffic.traffic_totals \\
        /data/tables --out /data/out/totals --save /data/results/totals

``JOB`` is ``<module>.<function>`` of ``recordflow.plans`` (or ``streaming.jobs.<function>``).
The result is shown (``--show N`` rows) or saved as Parquet (``--save PATH``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, func = job.rpartition(".")
    package = "recordflow" if module_name.startswith("streaming") else "recordflow.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    fn = getattr(module, func, None)
    if fn is None or func.startswith("_") or not callable(fn):
        raise SystemExit(f"no job named {job}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recordflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function>, for example traffic.traffic_totals")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="output folder for jobs that write files")
    parser.add_argument("--save", help="save the returned rows as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"recordflow {args.job}").getOrCreate()
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.root, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
