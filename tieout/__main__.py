"""Entry point for `python -m tieout`, also usable as the `spark-submit` application file."""

import sys

from tieout.cli import main

sys.exit(main())
