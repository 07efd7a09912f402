"""CLI entry point for ``python -m reelcast`` and ``spark-submit``."""

from reelcast.cli import main

raise SystemExit(main())
