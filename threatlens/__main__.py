"""Entry point for ``python -m threatlens`` and for ``spark-submit``."""

from threatlens.cli import main

if __name__ == "__main__":
    main()
