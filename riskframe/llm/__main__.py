"""CLI entry point for the corpus jobs: ``python -m riskframe.llm JOB DATA_DIR [options]``."""

from riskframe import cli
from riskframe.llm import queries

if __name__ == "__main__":
    cli.main(jobs={name: getattr(queries, name) for name in queries.__all__})
