"""CLI entry point for ``python -m offblock`` and ``spark-submit``."""

from offblock.cli import main

if __name__ == "__main__":
    main()
