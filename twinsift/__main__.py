"""Entry point for ``python -m twinsift`` and for ``spark-submit``."""

from twinsift.cli import main

if __name__ == "__main__":
    main()
