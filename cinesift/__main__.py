"""Run one job over a folder of tables and write its result as Parquet.

    python -m cinesift movies_with_ratings /data/films --output /out/movies
    spark-submit --master yarn cinesift/__main__.py full_refresh_movie_data /data/films --output /out/report

Jobs are the functions of ``cinesift.jobs``; ``--list`` prints their names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cinesift import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinesift", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="new folder for the result as Parquet (must not exist yet)")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and a folder")
    from cinesift.session import build_session
    spark = build_session(f"cinesift-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
