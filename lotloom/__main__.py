"""CLI entry point for ``python -m lotloom`` and ``spark-submit``."""

from lotloom.cli import main

if __name__ == "__main__":
    main()
