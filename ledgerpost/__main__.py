"""Entry point for ``python -m ledgerpost`` and spark-submit."""

import sys

from ledgerpost.cli import main

if __name__ == "__main__":
    sys.exit(main())
