"""Entry point for `python -m tapehouse.llm`."""

from tapehouse.llm.cli import main

main()
