"""Entry point for `python -m rackrank` and `spark-submit`."""

import sys

from rackrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
