"""Entry point for ``python -m estate_audit`` and ``spark-submit``."""

from estate_audit.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
