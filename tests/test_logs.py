"""Log parsing and counting on hand-built lines."""

import datetime as dt

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_relabel_rules_apply_in_order(spark):
    from vigil.operators.relabel import Rule, relabel, relabel_keep
    df = spark.createDataFrame([({"a": "x-1", "b": "y"},), ({"a": "z"},)], "labels map<string,string>")
    rules = [Rule(("a",), "__stem", regex="(.*)-[0-9]+"), Rule(("__stem", "b"), "c", separator="/"), Rule((), "b", replacement="")]
    assert [r[0] for r in relabel(df, rules).collect()] == [{"a": "x-1", "c": "x/y"}, {"a": "z", "c": "/"}]
    assert relabel_keep(df, ["a", "b"], "x.*;y").count() == 1
