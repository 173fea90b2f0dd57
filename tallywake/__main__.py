"""CLI entry point for ``python -m tallywake`` and ``spark-submit``."""

from tallywake.cli import main

if __name__ == "__main__":
    main()
