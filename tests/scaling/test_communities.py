from pyspark.sql import DataFrameWriter

from lectern.operators.communities import find_communities


def test_graph_is_not_broadcast_in_any_iteration(spark, monkeypatch, capsys):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    edges = [
        tuple(endpoints) for endpoints in ("ab", "bc", "ac", "cd", "de", "ef", "df")
    ]
    assert (
        find_communities(spark.createDataFrame(edges, ["source", "target"])).count()
        == 6
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
