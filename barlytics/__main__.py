"""CLI entry point for ``python -m barlytics`` and ``spark-submit``."""

from barlytics.cli import main

main()
