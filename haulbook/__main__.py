"""CLI entry point for ``python -m haulbook`` and ``spark-submit``."""

import sys

from haulbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
