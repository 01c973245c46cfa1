"""Command-line entry point for the corpus jobs: ``python -m tillcast.llm JOB INPUT_DIR``."""

from tillcast.cli import main
from tillcast.jobs import get_module_jobs
from tillcast.llm import jobs

main(jobs=get_module_jobs(jobs), program="tillcast.llm")
