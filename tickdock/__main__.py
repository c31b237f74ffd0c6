"""CLI entry point: run ``python -m tickdock``, or pass this file to ``spark-submit``."""

import sys

from tickdock.cli.main import main

sys.exit(main())
