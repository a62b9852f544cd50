"""``python -m linetally ...`` runs the command line of ``linetally.cli``."""

import sys

from linetally.cli import main

sys.exit(main())
