"""CLI entry point for ``python -m jamcast`` and ``spark-submit``."""

from jamcast.cli import main

if __name__ == "__main__":
    main()
