"""CLI entry point for ``python -m tallyframe``; can also be run with spark-submit."""

from tallyframe.cli import main

if __name__ == "__main__":
    main()
