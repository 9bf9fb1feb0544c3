"""``python -m tillroll a 10`` runs the report job. This file can also be passed to ``spark-submit``."""

import sys

from tillroll.cli.report import main

if __name__ == "__main__":
    sys.exit(main())
