"""CLI entry point. Run with `python -m tidewatch` or pass this file to spark-submit."""

import sys

from tidewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
