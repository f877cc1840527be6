"""Entry point for `python -m coinassay` and spark-submit."""

import sys

from coinassay.cli import main

if __name__ == "__main__":
    sys.exit(main())
