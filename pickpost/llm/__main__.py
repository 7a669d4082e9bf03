from pickpost.cli import main
from pickpost.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="pickpost.llm")
