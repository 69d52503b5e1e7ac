"""Run the jobs with `python -m tickbars`, or pass this file to spark-submit."""

import sys

from tickbars.cli import main

sys.exit(main())
