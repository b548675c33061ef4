"""CLI entry point: ``python -m lotwash.llm JOB DATA_DIR``."""

from lotwash.catalog import discover_jobs
from lotwash.cli import main
from lotwash.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), about="Prepare a text corpus for training.")
