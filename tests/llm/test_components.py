import random

from airshed.llm.components import connected_components


def test_chains_stars_and_odd_links(spark):
    rng = random.Random(3)
    names = rng.sample(range(-500, 500), 400)
    links = list(zip(names[:60], names[1:61], strict=True)) + [(names[100], x) for x in names[101:200]]
    links += [(names[300], names[301]), (names[301], names[300]), (names[302], names[302]), (None, names[1])]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = [names[:61], names[100:200], names[300:302]]
    assert found == {x: min(g) for g in groups for x in g}
