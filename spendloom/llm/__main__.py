"""CLI entry point for `python -m spendloom.llm` and `spark-submit`."""

from spendloom.llm.cli import main

if __name__ == "__main__":
    main()
