"""Entry point for ``python -m shardalign`` and ``spark-submit``."""

import sys

from shardalign.cli import main

if __name__ == "__main__":
    sys.exit(main())
