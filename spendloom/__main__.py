"""CLI entry point for `python -m spendloom` and `spark-submit`."""

from spendloom.cli import main

if __name__ == "__main__":
    main()
