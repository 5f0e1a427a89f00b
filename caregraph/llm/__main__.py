"""Entry point for ``python -m caregraph.llm`` and ``spark-submit``."""

from caregraph.llm.cli import main

if __name__ == "__main__":
    main()
