"""Entry point for ``python -m crosspaths`` and for ``spark-submit``."""

import sys

from crosspaths.cli import main

if __name__ == "__main__":
    sys.exit(main())
