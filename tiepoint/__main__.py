"""Entry point for ``python -m tiepoint`` and ``spark-submit``."""

import sys

from tiepoint.cli import main

sys.exit(main())
