"""CLI entry point for `python -m stallhouse` and `spark-submit`."""

import sys

from stallhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
