"""CLI entry point for the corpus jobs: ``python -m clickloom.llm <job> --source <folder> [--save <folder>]``."""

import sys

from clickloom.cli import main
from clickloom.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
