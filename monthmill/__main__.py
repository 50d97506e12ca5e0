"""Entry point for ``python -m monthmill`` and ``spark-submit``."""

from monthmill.cli import main

raise SystemExit(main())
