from chainsieve.cli import main
from chainsieve.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, program="chainsieve.llm")
