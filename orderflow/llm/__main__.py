"""Run a corpus query from the command line: `python -m orderflow.llm <query> <folder> [options]`."""

from orderflow.cli import main
from orderflow.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
