"""Run a text job by name: ``python -m lodgerank.llm JOB DATA_DIR``. Omit the job name to list all jobs."""

from lodgerank.__main__ import main
from lodgerank.catalogue import get_module_jobs
from lodgerank.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
