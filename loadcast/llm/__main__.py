"""CLI entry point for the corpus jobs: ``python -m loadcast.llm JOB DATA_DIR [options]``."""

import sys

from loadcast import catalog, cli
from loadcast.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(jobs=catalog.get_module_jobs(jobs)))
