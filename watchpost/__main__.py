"""Entry point for ``python -m watchpost`` and application file for ``spark-submit``."""

from watchpost.cli import main

main()
