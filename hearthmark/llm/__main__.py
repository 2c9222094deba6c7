from hearthmark.cli import main
from hearthmark.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="hearthmark.llm")
