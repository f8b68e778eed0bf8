"""The command line of the corpus jobs: ``python -m civicstats.llm JOB DATA_DIR [options]``."""

from civicstats.cli import main
from civicstats.llm import jobs

if __name__ == "__main__":
    main(available={name: getattr(jobs, name) for name in jobs.__all__})
