"""CLI entry point. Run with ``python -m bestiary``, or pass this file to ``spark-submit``."""

from bestiary.cli import main

if __name__ == "__main__":
    main()
