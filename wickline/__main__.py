"""Entry point for ``python -m wickline`` and for ``spark-submit``."""

import sys

from wickline.cli import main

if __name__ == "__main__":
    sys.exit(main())
