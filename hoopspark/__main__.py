"""Run one job from the command line.

    python -m hoopspark JOB DATA_DIR [options]
    python -m hoopspark leaderboard DATA_DIR --stat ts_pct --season 2023-24
    python -m hoopspark team_history DATA_DIR --where "team_id = 1610612737"
    python -m hoopspark stream LANDING_DIR TABLES_DIR

``python -m hoopspark JOB --help`` lists a job's own options, which are the
parameters of its function.  ``--where`` keeps the result rows that meet a SQL
condition.  ``--out`` writes the result as Parquet to a new folder; otherwise
the first ``--show`` rows are printed.  ``--checkpoint-dir`` names the shared
folder for checkpoints and sink tables when the session has none.  ``stream``
merges landed game-log files into current rows, team form and standings.
"""

from __future__ import annotations

import argparse
import inspect

from hoopspark.plans.registry import QUERIES
from hoopspark.session import local_session
from hoopspark.streaming.game_logs import run_game_log_stream


def _parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", default="local[*]")
    session.add_argument("--checkpoint-dir")
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("data_dir")
    result.add_argument("--where")
    result.add_argument("--show", type=int, default=20)
    result.add_argument("--out")

    parser = argparse.ArgumentParser(prog="python -m hoopspark", description="Run one hoopspark job.")
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(QUERIES.items()):
        summary = inspect.getdoc(job).split("\n")[0]
        options = jobs.add_parser(name, parents=[session, result], help=summary, description=summary)
        for option in _options(name):
            kind = int if option.annotation.startswith("int") else str
            options.add_argument("--" + option.name.replace("_", "-"), type=kind, default=option.default)
    stream = jobs.add_parser("stream", parents=[session], help="Keep current game rows, form and standings as files land.")
    stream.add_argument("landing_dir")
    stream.add_argument("tables_dir")
    stream.add_argument("--keep-running", action="store_true", help="wait for more files instead of stopping after those that landed")
    return parser


def _options(job: str) -> list[inspect.Parameter]:
    """The parameters of a job after the session and the data folder."""
    return list(inspect.signature(QUERIES[job]).parameters.values())[2:]


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = local_session(master=args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.job == "stream":
        run_game_log_stream(spark, args.landing_dir, args.tables_dir, available_now=not args.keep_running).awaitTermination()
        return
    df = QUERIES[args.job](spark, args.data_dir, **{option.name: getattr(args, option.name) for option in _options(args.job)})
    if args.where:
        df = df.where(args.where)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
