"""Entry point for ``python -m footfall.llm`` and ``spark-submit``."""

from footfall.cli import build_parser, run_command
from footfall.llm.jobs import COMMANDS

if __name__ == "__main__":
    run_command(
        build_parser(COMMANDS, "footfall.llm", "Turn documents into training data.")
    )
