"""Entry point for `python -m quayflow`."""

from quayflow.cli import main

main()
