"""Entry point for ``python -m ratinglens`` and spark-submit."""

import sys

from ratinglens.cli import main

if __name__ == "__main__":
    sys.exit(main())
