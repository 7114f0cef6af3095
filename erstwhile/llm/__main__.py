"""The corpus jobs on the command line: ``python -m erstwhile.llm --help``."""

import sys

from erstwhile.cli import main
from erstwhile.llm.jobs import JOBS

sys.exit(main(jobs={job.__name__: job for job in JOBS}))
