"""CLI entry point for ``python -m cartpath.llm``."""

from cartpath.llm.cli import main

if __name__ == "__main__":
    main()
