"""Entry point for ``python -m reachmill``."""

import sys

from reachmill.cli import main

sys.exit(main())
