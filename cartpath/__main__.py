"""Entry point for ``python -m cartpath`` and ``spark-submit``."""

from cartpath.cli import main

if __name__ == "__main__":
    main()
