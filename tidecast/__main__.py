"""CLI entry point for ``python -m tidecast`` and ``spark-submit``."""

from tidecast.cli import main

if __name__ == "__main__":
    main()
