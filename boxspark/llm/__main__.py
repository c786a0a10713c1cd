"""CLI for the corpus jobs: ``python -m boxspark.llm JOB DATA_DIR [options]``."""

from boxspark.cli import main
from boxspark.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
