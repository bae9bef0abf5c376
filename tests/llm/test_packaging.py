"""Tests that text operators deserialize without the library installed and are exposed as named jobs."""

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from lodgerank.catalogue import get_module_jobs
from lodgerank.llm import (
    decontamination,
    html_text,
    jaccard,
    jobs,
    language,
    language_model,
    licenses,
    pii,
    repeats,
    unigram,
)

TASK_CODE = (
    decontamination._WindowMatcher,
    html_text.render,
    jaccard._verify_candidates,
    language.LanguageIdentifier,
    language_model._train_partition,
    licenses._LicenseScanner,
    pii.RECOGNIZERS,
    repeats._match_passages,
    repeats._route_passages,
    unigram._lookup_word_counts,
)


def test_task_code_unpickles_without_library_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['lodgerank'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(TASK_CODE),
        cwd=tmp_path,
        check=True,
    )


def test_cli_exposes_one_job_per_operator():
    assert len(get_module_jobs(jobs)) == 10
