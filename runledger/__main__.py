"""Entry point for ``python -m runledger`` and ``spark-submit runledger/__main__.py``."""

from runledger.cli import main

main()
