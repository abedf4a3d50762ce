"""CLI entry point for ``python -m wareloom`` and ``spark-submit``."""

import sys

from wareloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
