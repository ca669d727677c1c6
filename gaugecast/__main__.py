"""Command-line entry point: `python -m gaugecast JOB --input FOLDER --output FOLDER`."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from gaugecast.catalog import JOBS
from gaugecast.session import build_session
from gaugecast.sources.csv_files import write_csv
from gaugecast.sources.storage import scratch_scope, write_table
from gaugecast.sources.tables import COLUMN_NAMES_SETTING


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="gaugecast",
        description="Run one job on a folder of tables.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for `result` and whatever else the job writes",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of `result`",
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    parser.add_argument(
        "--columns",
        metavar="OURS=THEIRS,...",
        help="what the input files call a column, as in location=sensor",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named in `argv` and write its DataFrame to `result` in the output directory."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown_options := options.keys() - set(job_params):
        parser.error(
            f"{args.job} has no argument {', '.join(sorted(unknown_options))}; it takes {job_params}"
        )
    if "output_dir" in job_params:
        options["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gaugecast").setLevel(logging.INFO)
    write = write_csv if args.format == "csv" else write_table
    spark = build_session(
        settings={COLUMN_NAMES_SETTING: args.columns} if args.columns else None
    )
    with scratch_scope(spark):
        write(job(spark, args.input, **options), f"{args.output}/result")


if __name__ == "__main__":
    main()
