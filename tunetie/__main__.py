"""CLI entry point for `python -m tunetie` and spark-submit."""

from tunetie.cli import main

if __name__ == "__main__":
    main()
