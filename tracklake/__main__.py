"""CLI entry point for ``python -m tracklake`` and ``spark-submit``."""

import sys

from tracklake.cli import main

if __name__ == "__main__":
    sys.exit(main())
