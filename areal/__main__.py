"""CLI entry point for `python -m areal` and spark-submit."""

from areal.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
