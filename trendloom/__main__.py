"""CLI entry point. Run `python -m trendloom` or pass this file to spark-submit."""

from trendloom.cli import main

main()
