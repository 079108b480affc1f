import numpy as np
import pytest

from tessera.plans import business as b
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(b.parts_ordered_by_nation, b.PARTS_ORDERED_BY_NATION_SQL),
                                     (b.customer_event_counts, b.CUSTOMER_EVENT_COUNTS_SQL)], ids=["parts", "events"])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_segments_are_settled_clusters(spark, data_root, size):
    rows = b.customer_segments(spark, f"{data_root}/{size}").toPandas()
    expected = duck("SELECT count(DISTINCT o_custkey) AS n FROM orders WHERE o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL", f"{data_root}/{size}")
    assert len(rows) == expected.n[0] and set(rows.cluster) == {0, 1, 2}
    x = rows[["purchases", "spend", "recency_days"]].astype(float)
    x = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    centres = np.stack([x[rows.cluster == k].mean(0) for k in range(3)])
    distances = np.linalg.norm(x[:, None] - centres, axis=2)
    assert np.allclose(distances[range(len(x)), rows.cluster], rows.distance, atol=1e-6) and np.allclose(distances.min(1), rows.distance, atol=1e-6)
