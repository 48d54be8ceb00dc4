"""Every job that has reference SQL returns the same rows as that SQL on DuckDB."""

import importlib

import pytest

from tests.oracle import compare, data_root

MODULES = ["relayspark.plans.messages", "relayspark.plans.deliveries", "relayspark.plans.headers",
           "relayspark.plans.transfers", "relayspark.plans.changes", "relayspark.plans.audits",
           "relayspark.plans.reports", "relayspark.plans.lifecycle", "relayspark.plans.replicas",
           "relayspark.plans.payments", "relayspark.plans.summaries", "relayspark.streaming.jobs",
           "relayspark.streaming.kept"]
SHARED = {"UNIFIED_SQL", "UNIQUE_SQL", "CLASSIFIED_SQL"}


def _cases():
    out = []
    for modname in MODULES:
        mod = importlib.import_module(modname)
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and name not in SHARED:
                job = name[:-4].lower()
                if hasattr(mod, job):
                    out.append(pytest.param(modname, job, name, id=job))
    return out


CASES = _cases()


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("modname,job,const", CASES)
def test_job_matches_reference_sql(spark, sf, modname, job, const):
    mod = importlib.import_module(modname)
    root = data_root(sf)
    problems = compare(getattr(mod, job)(spark, root), getattr(mod, const), root)
    assert not problems, "\n".join(problems)
