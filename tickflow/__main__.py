"""CLI entry point. Run ``python -m tickflow`` or pass this file to ``spark-submit``."""

from tickflow.cli import main

if __name__ == "__main__":
    main()
