"""CLI entry point. Run `python -m daytally`, or pass this file to `spark-submit`."""

import sys

from daytally.cli import main

if __name__ == "__main__":
    sys.exit(main())
