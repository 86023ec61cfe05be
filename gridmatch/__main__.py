"""Entry point for ``python -m gridmatch`` and ``spark-submit``."""

from gridmatch.cli import main

if __name__ == "__main__":
    main()
