"""Run one corpus job: ``python -m pressmark.llm JOB FOLDER``."""

import sys

from pressmark.cli import discover_jobs, main
from pressmark.llm import jobs

sys.exit(main(jobs=discover_jobs(jobs)))
