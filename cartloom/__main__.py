"""Run with ``python -m cartloom`` or pass this file to ``spark-submit``."""

from cartloom.cli import main

if __name__ == "__main__":
    main()
