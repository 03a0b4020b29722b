"""CLI entry point for ``python -m spendloom`` and ``spark-submit spendloom/__main__.py``."""

import sys

from spendloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
