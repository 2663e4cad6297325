"""Run a job with `python -m starmill`, or pass this file to `spark-submit`."""

import sys

from starmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
