"""Entry point for ``python -m timepoint.llm``."""

from timepoint.llm.cli import main

if __name__ == "__main__":
    main()
