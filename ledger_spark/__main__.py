"""Entry point for ``python -m ledger_spark`` and spark-submit."""

import sys

from ledger_spark.cli import main

if __name__ == "__main__":
    sys.exit(main())
