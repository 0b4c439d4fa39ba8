"""Stored neighbour lists give what the graph gives, without ranking it again."""

from seqrec.operators.recommend import candidate_lists
from seqrec.params import Params
from seqrec.plans import jobs
from seqrec.plans.dump import Dump
from seqrec.sinks import neighbours


def test_stored_lists_serve_continuations(spark, sf0001, tmp_path):
    folder = f"{tmp_path}/it's stored"
    neighbours.write_neighbours(Dump(spark, sf0001).graph("track"), folder)
    expected = sorted(jobs.candidate_neighbours(spark, sf0001).collect())
    # a later session knows the folder alone
    spark.sql(f"DROP TABLE {neighbours._table_name(folder)}")
    assert expected and sorted(jobs.candidate_neighbours(spark, sf0001, folder).collect()) == expected
    # written anew, the folder holds the new lists alone
    neighbours.write_neighbours(spark.createDataFrame([(1, 2, 5), (1, 3, 7), (1, 0, 5)], "src int, dst int, score long"), folder)
    assert sorted(map(tuple, neighbours.read_neighbours(spark, folder).collect())) == [(1, 1, 3, 7), (1, 2, 0, 5), (1, 3, 2, 5)]


def test_lists_are_read_where_they_lie(spark, tmp_path):
    edges = spark.range(1000).selectExpr("cast(id % 50 as int) src", "cast(id as int) dst", "id score")
    stored = neighbours.write_neighbours(edges, str(tmp_path / "lists"))
    grouped = stored.where("rank <= 5").groupBy("src").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
    queries = spark.createDataFrame([(1, [3, 4])], "pid long, seeds array<int>")
    assert {r.seed: r.dsts[:2] for r in candidate_lists(queries, stored, Params(), 510).collect()} == {3: [953, 903], 4: [954, 904]}
