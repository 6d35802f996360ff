"""CLI entry point. Run with `python -m cellarbook`, or pass this file to `spark-submit`."""

import sys

from cellarbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
