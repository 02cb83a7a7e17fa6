"""CLI entry point: ``python -m ledgermill.llm <job> --data-dir <folder> [options]``."""

from ledgermill.cli import main
from ledgermill.llm.jobs import CATALOG

if __name__ == "__main__":
    main(catalog=CATALOG)
