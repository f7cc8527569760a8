"""CLI entry point for ``python -m runledger.llm``."""

from runledger.llm.cli import main

main()
