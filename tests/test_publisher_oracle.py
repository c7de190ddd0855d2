"""Publisher audits agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, sf_dir
from tideline.plans import publisher
from tideline.plans import publisher_sql as sql

CASES = [
    (publisher.publish_reconciliation, sql.PUBLISH_RECONCILIATION_SQL),
    (publisher.log_lag_by_partition, sql.LOG_LAG_BY_PARTITION_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publisher_audits_match_sql(spark, job, query, scale):
    root = sf_dir(scale)
    assert_same_rows(job(spark, root), query, root)
