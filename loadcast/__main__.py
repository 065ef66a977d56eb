"""CLI entry point for ``python -m loadcast`` and ``spark-submit``."""

import sys

from loadcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
