"""CLI entry point for the corpus jobs, e.g. ``python -m martwright.llm list``."""

from martwright.cli import main
from martwright.llm import queries
from martwright.plans.job import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
