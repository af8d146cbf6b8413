import random

from renewcast.llm.components import with_component_ids
from tests.llm.made_up import reference_connected_components


def test_component_id_is_min_id_for_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2500, leaf) for leaf in range(2000, 2300)],
        *[(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(260)],
        (3000, 3000),
        (1, 0),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {4000})
    first_ids = dict(zip(nodes, rng.sample(range(10_000), len(nodes))))

    actual_df = with_component_ids(
        spark.createDataFrame(first_ids.items(), "node long, first_id long"),
        spark.createDataFrame(edges, "a long, b long"),
    )

    expected = reference_connected_components(
        first_ids.values(), [(first_ids[a], first_ids[b]) for a, b in edges]
    )
    assert sorted(actual_df.select("first_id", "component_id").collect()) == sorted(
        expected.items()
    )
