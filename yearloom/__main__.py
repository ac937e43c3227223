"""CLI entry point for ``python -m yearloom`` and spark-submit."""

import sys

from yearloom.cli import main

sys.exit(main())
