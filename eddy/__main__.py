"""Run one job over a folder of feed tables and print or save its result.

    python -m eddy JOB DATA_DIR [--rows N] [--out PATH] [--side DIR] [--master URL]
    python -m eddy LIVE_JOB DATA_DIR --root DIR [--interval "10 seconds"] [--seconds N] [--store rocksdb] [--max-files N]

``--out`` writes the full result as parquet; otherwise every row is
printed, or the first ``--rows``. ``--side`` names the folder for a job's side outputs
(quarantined lines, late rows, watermark reports) where the job has them. ``spark.checkpoint.dir`` must name a shared folder for jobs
that write tables or keep streaming checkpoints.

A live job resumes from ``--root``. With ``--interval`` it goes on with new input until it is interrupted, or for
``--seconds``, and prints the results of every micro-batch as they come.
"""

from __future__ import annotations

import argparse
import inspect

from eddy.plans.catalog import JOBS
from eddy.session import build_session
from eddy.sinks.console import print_rows
from eddy.streaming.runner import STORES


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eddy", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=None)
    parser.add_argument("--out")
    parser.add_argument("--side")
    parser.add_argument("--master")
    live = parser.add_argument_group("live jobs")
    live.add_argument("--root")
    live.add_argument("--interval")
    live.add_argument("--seconds", type=float)
    live.add_argument("--store", choices=sorted(STORES))
    live.add_argument("--max-files", type=int)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"eddy-{args.job}")
    job = JOBS[args.job]
    extra = {}
    if args.side and "side_outputs" in inspect.signature(job).parameters:
        extra["side_outputs"] = args.side
    if any(p.kind is p.VAR_KEYWORD for p in inspect.signature(job).parameters.values()):
        extra = {name: getattr(args, name) for name in ("root", "interval", "seconds", "store", "max_files")}
        extra["show"] = print_rows if args.interval else None
    result = job(spark, args.data_dir, **extra)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    elif not args.interval:
        print_rows(result, args.rows)


if __name__ == "__main__":
    main()
