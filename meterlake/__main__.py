"""Entry point for ``python -m meterlake`` and for ``spark-submit``."""

from meterlake.cli import main

if __name__ == "__main__":
    main()
