"""Entry point for ``python -m examlake`` and ``spark-submit``."""

from examlake.cli import main

main()
