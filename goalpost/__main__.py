"""CLI entry point for ``python -m goalpost`` and ``spark-submit``."""

import sys

from goalpost.cli import main

if __name__ == "__main__":
    sys.exit(main())
