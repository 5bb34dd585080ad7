"""Entry point for ``python -m chartmill`` and ``spark-submit``."""

import sys

from chartmill.cli import main

sys.exit(main())
