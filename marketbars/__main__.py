"""Entry point for `python -m marketbars` and `spark-submit`."""

import sys

from marketbars.cli import main

if __name__ == "__main__":
    sys.exit(main())
