"""CLI entry point for ``python -m wavebook`` and ``spark-submit``."""

from wavebook.cli import main

if __name__ == "__main__":
    main()
