"""CLI entry point for ``python -m lotwash`` and ``spark-submit``."""

from lotwash.cli import main

if __name__ == "__main__":
    main()
