"""CLI entry point for ``python -m lanescope``."""

import sys

from lanescope.cli import main

if __name__ == "__main__":
    sys.exit(main())
