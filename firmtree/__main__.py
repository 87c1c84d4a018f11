"""Entry point for ``python -m firmtree`` and ``spark-submit``."""

import sys

from firmtree.cli import main

if __name__ == "__main__":
    sys.exit(main())
