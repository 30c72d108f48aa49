"""Writing and reading back result tables and stored parameters."""

import os

from pyspark.sql import types as T

from panelspark.plans import models, postings
from panelspark.sources.store import load_model, read_delimited, write_table


def test_sector_changes_round_trip_through_csv(spark, sf01, tmp_path):
    df = postings.sector_pre_post_change(spark, sf01)
    path = str(tmp_path / "changes")
    write_table(df, path, fmt="csv")
    back = read_delimited(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    names = [r.sector_name for r in df.collect()]
    assert any("," in n for n in names) or any("&" in n for n in names)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("sector_name,pre_avg,post_avg,pct_change")


def test_csv_keeps_separators_quotes_and_missing_values(spark, tmp_path):
    # made-up sector names with a separator, a quote and non-ASCII letters
    rows = [("Care, Home & Health", 1.5, None), ('Say "hi"', None, 2.0), ("Ångström Labs", 3.0, 4.0)]
    schema = "name string, a double, b double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "t")
    write_table(df, path)
    back = read_delimited(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_twfe_parameters_reload(spark, sf001, tmp_path):
    path = str(tmp_path / "twfe")
    fitted = models.posting_twfe(spark, sf001, model_path=path).collect()[0]
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("n", T.LongType()), ("n_series", T.LongType()), ("coef", T.DoubleType()), ("se", T.DoubleType()),
        ("ci_low", T.DoubleType()), ("ci_high", T.DoubleType()), ("r2_within", T.DoubleType())]])
    assert load_model(spark, path, schema).collect()[0] == fitted
