"""Hashtag topics on small made-up posts, and connected groups."""

from murmuration.operators.components import connected
from murmuration.plans import topics


def test_connected_groups(spark):
    chain = [(n, n + 1) for n in range(1, 40)] + [(50, 52), (52, 51), (60, 60)]
    found = dict(map(tuple, connected(spark.createDataFrame(chain, "a int, b int")).collect()))
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys((50, 51, 52), 50), 60: 60}
    assert connected(spark.createDataFrame([], "a int, b int")).count() == 0


def test_topics(spark, scratch):
    texts = ["#Tea #tea! #Milk", "#tea #milk", "#milk, #Sugar", "#milk #sugar", "#tea", "# #été x#no", "#rain #tea", None, "none"]
    rows = [*enumerate(texts), (1, texts[1])]
    spark.createDataFrame(rows, "post_id long, text string").write.parquet(f"{scratch}/statuses.parquet")
    found = {r.tag: tuple(r)[1:] for r in topics.tag_topics(spark, scratch).collect()}
    assert found == {"#milk": (4, "#milk", 6), "#tea": (4, "#milk", 6), "#sugar": (2, "#milk", 6),
                     "#rain": (1, "#rain", 1), "#été": (1, "#été", 1)}
    # Tea and milk share two of six posts, sugar and milk two of four.
    strict = {r.tag: r.topic for r in topics.tag_topics(spark, scratch, min_share=0.5).collect()}
    assert strict["#sugar"] == "#milk" and strict["#tea"] == "#tea"
