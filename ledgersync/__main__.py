"""Run a job with ``python -m ledgersync``, or by passing this file to ``spark-submit``."""

import sys

from ledgersync.cli import main

if __name__ == "__main__":
    sys.exit(main())
