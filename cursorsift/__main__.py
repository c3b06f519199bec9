"""CLI entry point for ``python -m cursorsift`` and ``spark-submit``."""

from cursorsift.cli import main

if __name__ == "__main__":
    main()
