"""CLI entry point for the corpus preparation jobs: ``python -m undertone.llm jobs``."""

from undertone.cli import main
from undertone.jobs import discover_jobs
from undertone.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
