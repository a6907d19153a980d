"""CLI entry point, run with ``python -m logweir`` or as the ``spark-submit`` application file."""

import sys

from logweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
