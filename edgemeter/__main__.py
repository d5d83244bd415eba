"""CLI entry point for ``python -m edgemeter`` and ``spark-submit``."""

import sys

from edgemeter.cli import main

sys.exit(main())
