"""Links among vectors of several lengths."""

from __future__ import annotations

from chartwise.llm import vector_join


def test_vectors_of_every_length_are_joined(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0], [1.0, 0.0], [0.9, 0.1], [0.0, 1.0], [0.0, 0.0], None]
    rows = vector_join.join_vectors(spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [r.n_links for r in rows] == [1, 1, 0, 0, 2, 2, 2, 0, 0, 0]
    assert [r.component_id for r in rows] == [0, 0, 2, 3, 4, 4, 4, 7, 8, 9]
