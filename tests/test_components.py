"""Connected components (links made up for the test)."""

from bidlens.operators import components as C


def test_turns_leave_no_tables_with_the_driver(spark, monkeypatch, capsys):
    whole = C.checkpointed
    monkeypatch.setattr(C, "checkpointed", lambda pairs: (pairs.explain(), whole(pairs))[1])
    links = spark.createDataFrame([(n, n + 1) for n in range(9)] + [(20, 21)], "a long, b long")
    roots = {r.node: r.root for r in C.connected_components(links).collect()}
    assert roots == {n: 0 for n in range(1, 10)} | {21: 20}
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
