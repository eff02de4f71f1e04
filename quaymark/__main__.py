"""Entry point for ``python -m quaymark`` and ``spark-submit``."""

from quaymark.cli import main

if __name__ == "__main__":
    main()
