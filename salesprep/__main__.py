"""Entry point for ``python -m salesprep`` and for ``spark-submit``."""

from salesprep.cli import main

if __name__ == "__main__":
    main()
