"""Run one corpus job: ``python -m martlet.llm JOB --source DIR --target DIR``."""

from martlet.llm.command_line import run_selected_job
from martlet.llm.jobs import JOBS

if __name__ == "__main__":
    run_selected_job(JOBS)
