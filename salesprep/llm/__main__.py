"""Run a corpus job: ``python -m salesprep.llm JOB SOURCE [--output FOLDER]``."""

from salesprep.cli import collect_jobs, main
from salesprep.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
