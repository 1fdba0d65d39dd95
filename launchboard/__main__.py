"""Entry point for ``python -m launchboard`` and ``spark-submit``."""

import sys

from launchboard.cli import main

sys.exit(main())
