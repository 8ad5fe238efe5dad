"""Run one corpus job: ``python -m pentaframe.llm JOB --input FOLDER --output FOLDER``."""

from pentaframe.cli import main
from pentaframe.llm.reports import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
