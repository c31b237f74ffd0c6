from pathlib import Path

from tickdock.plans.catalog import get_description, get_builtin_jobs
from tickdock.plans.statements import sql_statements

JOBS_DOC_PATH = Path(__file__).parents[2] / "docs" / "jobs.md"


def test_every_job_is_documented_with_its_description():
    jobs_doc = JOBS_DOC_PATH.read_text(encoding="utf-8")
    for name, job in get_builtin_jobs().items():
        assert f"`{name}`" in jobs_doc and get_description(job) in jobs_doc, name


def test_every_sql_statement_belongs_to_a_job():
    assert sql_statements().keys() <= get_builtin_jobs().keys()
