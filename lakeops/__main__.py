"""Entry point for ``python -m lakeops`` and ``spark-submit``."""

import sys

from lakeops.cli import main

sys.exit(main())
