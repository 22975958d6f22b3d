"""CLI entry point for ``python -m staypower`` and spark-submit."""

import sys

from staypower.cli import main

sys.exit(main())
