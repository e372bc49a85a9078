"""CLI entry point for ``python -m lull`` and ``spark-submit``."""

from lull.cli import main

if __name__ == "__main__":
    main()
