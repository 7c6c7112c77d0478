"""CLI entry point. Run ``python -m crossquote`` or pass this file to ``spark-submit``."""

from crossquote.cli import main

main()
