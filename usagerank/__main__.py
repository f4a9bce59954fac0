"""Entry point for ``python -m usagerank`` and ``spark-submit``."""

from usagerank.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
