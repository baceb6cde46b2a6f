"""Entry point for `python -m daybook` and for spark-submit."""

from daybook.cli import main

raise SystemExit(main())
