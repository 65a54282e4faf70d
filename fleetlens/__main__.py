"""Run one job from the command line.

    python -m fleetlens <job> <data_dir> [--out FOLDER] [--show N] [--master URL]

``<job>`` is the name of a function in :mod:`fleetlens.plans.batch`,
:mod:`fleetlens.plans.streams`, ``upkeep`` or ``outputs`` beside them, taking
``(spark, data_dir)``; archive jobs in :mod:`fleetlens.plans.ingest` take the
archive root as ``data_dir``. The result is written as Parquet to ``--out``
or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from fleetlens.plans import batch, ingest, outputs, streams, upkeep
from fleetlens.session import build_session

MODULES = (batch, streams, upkeep, outputs, ingest)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.getmodule(fn) is module:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL (default: the cluster's)")
    args = parser.parse_args(argv)
    spark = build_session(f"fleetlens-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
