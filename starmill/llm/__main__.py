"""CLI entry point for corpus jobs: `python -m starmill.llm JOB ...`."""

import sys

from starmill.cli import main
from starmill.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
