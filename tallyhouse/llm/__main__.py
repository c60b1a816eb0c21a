"""Run one corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.jobs import discover_jobs
from tallyhouse.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs("llm").items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument("--corpus", required=True, metavar="URI")
        subparser.add_argument(
            "--output", required=True, metavar="URI", help="a new folder"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
