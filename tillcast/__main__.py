"""Run a job with ``python -m tillcast`` or ``spark-submit tillcast/__main__.py``."""

from tillcast.cli import main

main()
