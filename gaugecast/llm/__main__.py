"""Command-line entry point: `python -m gaugecast.llm JOB --input FOLDER --output FOLDER`."""

from gaugecast.__main__ import main
from gaugecast.catalog import discover_jobs
from gaugecast.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
