"""CLI entry point for ``python -m tillgate`` and ``spark-submit``."""

from tillgate.cli import main

if __name__ == "__main__":
    main()
