"""The command line of the corpus jobs: python -m pairloom.llm list"""

import inspect

from pairloom.cli import main
from pairloom.llm import jobs

if __name__ == "__main__":
    functions = inspect.getmembers(jobs, inspect.isfunction)
    main(jobs={name: job for name, job in functions if job.__module__ == jobs.__name__})
