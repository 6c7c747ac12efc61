"""Entry point for `python -m starload` and for spark-submit."""

from starload.cli import main

if __name__ == "__main__":
    main()
