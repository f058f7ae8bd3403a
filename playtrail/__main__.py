"""CLI entry point for ``python -m playtrail`` and ``spark-submit``."""

from playtrail.cli import main

main()
