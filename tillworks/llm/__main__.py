"""Command-line entry point for the text jobs: `python -m tillworks.llm --help`."""

from tillworks.cli import main
from tillworks.jobs import get_module_jobs
from tillworks.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
