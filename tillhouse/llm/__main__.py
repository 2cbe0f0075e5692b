"""Run one corpus job from the command line."""

import argparse
from collections.abc import Sequence

from tillhouse.llm.queries import JOBS
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with this many cores"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        job_parser.add_argument("data", help="the folder with the input tables")
        job_parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.local_cores), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
