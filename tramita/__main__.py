"""CLI entry point for ``python -m tramita`` and ``spark-submit``."""

from tramita.cli import main

if __name__ == "__main__":
    main()
