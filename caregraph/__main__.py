"""CLI entry point for ``python -m caregraph``."""

from caregraph.cli import main

if __name__ == "__main__":
    main()
