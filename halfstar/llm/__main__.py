"""The command line of the corpus jobs: ``python -m halfstar.llm --help``."""

from __future__ import annotations

from halfstar import cli
from halfstar.llm import jobs

if __name__ == "__main__":
    cli.run_jobs("halfstar.llm", cli.discover_jobs([jobs]))
