"""Entry point for ``python -m evenkeel.llm`` and for ``spark-submit``."""

from evenkeel.llm.cli import main

if __name__ == "__main__":
    main()
