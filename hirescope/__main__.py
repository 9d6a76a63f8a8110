"""Entry point for `python -m hirescope` and `spark-submit hirescope/__main__.py`."""

import sys

from hirescope.cli import main

if __name__ == "__main__":
    sys.exit(main())
