"""Command-line entry point: ``python -m lectern.llm JOB DATA``."""

from lectern.cli import main
from lectern.llm.jobs import CORPUS_JOBS

main(offered=CORPUS_JOBS)
