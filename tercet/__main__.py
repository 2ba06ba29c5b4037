"""Entry point for ``python -m tercet`` and ``spark-submit``."""

from tercet.cli import main

if __name__ == "__main__":
    main()
