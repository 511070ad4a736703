"""Entry point for ``python -m walletgrade`` and ``spark-submit``."""

import sys

from walletgrade.cli import main

sys.exit(main())
