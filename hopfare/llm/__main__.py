"""CLI entry point for the corpus jobs: ``python -m hopfare.llm <job> <source> [options]``."""

from hopfare.cli import main
from hopfare.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
