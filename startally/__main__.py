"""Entry point for ``python -m startally`` and for ``spark-submit``."""

from startally.cli import main

if __name__ == "__main__":
    main()
