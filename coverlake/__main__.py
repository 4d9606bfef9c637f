"""Entry point for ``python -m coverlake`` and ``spark-submit``."""

import sys

from coverlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
