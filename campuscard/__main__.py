"""Run one job from the command line.

    python -m campuscard JOB FOLDER [--output PATH] [--show N] [--master URL]
    spark-submit --py-files campuscard.zip campuscard/__main__.py JOB FOLDER --output PATH

``FOLDER`` holds the tables as ``<table>.parquet``; for ``export_folder_run`` it
is the folder of exported text files.  ``--hours 7-9,12`` and ``--batches 1,2``
choose what the hourly reports cover.  With ``--output`` the
result is written there as parquet (an existing path is refused); otherwise
the first ``--show`` rows are printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from campuscard.plans import jobs

    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def numbers(text: str) -> list[int]:
    """``7-9,12`` as 7, 8, 9 and 12."""
    found: list[int] = []
    for part in text.split(","):
        low, _, high = part.partition("-")
        found.extend(range(int(low), int(high or low) + 1))
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m campuscard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--hours", type=numbers)
    parser.add_argument("--batches", type=numbers)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(names)}")

    from campuscard.plans import jobs
    from campuscard.session import build_session

    job = getattr(jobs, args.job)
    chosen = {name: value for name, value in (("hours", args.hours), ("batches", args.batches)) if value is not None}
    if not chosen.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {' or '.join(chosen)}")

    spark = build_session(master=args.master, app_name=f"campuscard-{args.job}")
    result = job(spark, args.folder, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
