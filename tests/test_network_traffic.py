"""Test that graph iterations use no broadcasts, so their state stays on the executors."""

from tests.samples import make_df
from tests.usage import measured
from tillhouse.operators.communities import find_communities


def test_community_detection_does_not_broadcast(spark):
    edges = [
        (1, 2, 1.0),
        (1, 3, 1.0),
        (2, 3, 1.0),
        (3, 4, 0.1),
        (4, 5, 1.0),
        (4, 6, 1.0),
        (5, 6, 1.0),
    ]
    with measured(spark) as usage:
        communities = find_communities(
            make_df(spark, edges, "a int, b int, weight double")
        )
    assert (communities.select("community").distinct().count(), usage.broadcasts) == (
        2,
        0,
    )
