"""CLI entry point for ``python -m pressmark`` and ``spark-submit``."""

import sys

from pressmark.cli import main

sys.exit(main())
