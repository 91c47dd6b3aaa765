"""Run a corpus job: ``python -m tallyworks.llm COMMAND PATH... [--option VALUE]``."""

import sys

from tallyworks import cli
from tallyworks.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(cli.main(parser=cli.build_parser(JOBS, "tallyworks.llm")))
