"""CLI entry point for ``python -m matchmart`` and spark-submit."""

import sys

from matchmart.cli import main

sys.exit(main())
