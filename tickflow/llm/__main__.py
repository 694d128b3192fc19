"""Run the corpus commands with ``python -m tickflow.llm``."""

from tickflow.llm.cli import main

if __name__ == "__main__":
    main()
