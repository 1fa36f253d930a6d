"""Entry point for ``python -m metricloom`` and ``spark-submit``."""

from metricloom.cli import main

if __name__ == "__main__":
    main()
