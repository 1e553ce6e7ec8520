"""Run one job over a dataset folder from the command line.

    python -m encore popularity_evaluation /data/listens
    python -m encore model_comparison /data/listens --output /data/reports/comparison

Without ``--output`` the first rows are printed; with it the full result is
written as Parquet (replacing an earlier copy).
"""

from __future__ import annotations

import argparse

from encore.plans import catalogue_jobs, listening_jobs, model_jobs, popularity_jobs, selection_jobs, stream_jobs
from encore.session import build_session

JOB_MODULES = (popularity_jobs, catalogue_jobs, listening_jobs, model_jobs, selection_jobs, stream_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, such as popularity_evaluation")
    parser.add_argument("data_dir", help="folder holding tracks, interactions and interactions_test")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, such as local[8]; default: the session's")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
