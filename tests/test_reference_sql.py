"""Every job with reference SQL returns exactly what its SQL returns, on the smallest
generated tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import duck, frames_equal
from trafficpulse.plans import archive, arrival_stats, event_stats, ingestion, monitoring, output, visits
from trafficpulse.plans.sql import reference_sql

MODULES = (event_stats, arrival_stats, ingestion, archive, output, visits, monitoring)
SQL = reference_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = job(name)(spark, data_dir).toPandas()
    exp = duck(data_dir).execute(SQL[name]).df()
    ok, msg = frames_equal(got, exp)
    assert ok, msg
