"""CLI entry point for ``python -m bylines`` and ``spark-submit``."""

import sys

from bylines.cli import main

if __name__ == "__main__":
    sys.exit(main())
