"""Code labelling and crosswalk harmonisation on small tables built here."""

from panelspark.operators.codes import classify_codes, remap_codes, rule_matches

RULES = [("11-1111", "exact", "Exact Sector"), ("11-12", "prefix", "Five"), ("11-1", "prefix", "Four"),
         ("11-", "prefix", "Three"), ("11", "prefix", "Two"), ("22", "prefix", "Other Two"),
         ("33-4444", "exact", "Lonely Exact")]


def _rules(spark):
    return spark.createDataFrame(RULES, "pattern string, kind string, sector_name string")


def test_exact_beats_prefix_and_longest_prefix_wins(spark):
    codes = spark.createDataFrame([("11-1111",), ("11-1299",), ("11-1300",), ("11-2000",),
                                   ("22-0001",), ("99-9999",), ("33-4445",)], "occ_code string")
    out = {r.occ_code: r.sector_name for r in classify_codes(codes, _rules(spark), "Default").collect()}
    assert out == {"11-1111": "Exact Sector", "11-1299": "Five", "11-1300": "Four", "11-2000": "Three",
                   "22-0001": "Other Two", "99-9999": "Default", "33-4445": "Default"}
    m = {r.occ_code: r for r in rule_matches(codes, _rules(spark)).collect()}
    assert m["11-1111"].has_exact and m["11-1111"].longest_prefix == 4
    assert m["99-9999"].longest_prefix is None and m["99-9999"].has_exact is None


def test_remap_copies_on_split_and_averages_on_merge(spark):
    scores = spark.createDataFrame([("A", 1.0), ("B", 3.0), ("C", 5.0), ("D", None), ("E", 7.0)],
                                   "occ_code string, score double")
    xw = spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "Y1"), ("C", "Y2"), ("C", "Y2"), ("D", "Z")],
                               "code_from string, code_to string")
    out = {r.occ_code: (r.score, r.n_rows) for r in remap_codes(scores, xw).collect()}
    assert out == {"X": (2.0, 2), "Y1": (5.0, 1), "Y2": (5.0, 1), "Z": (None, 1), "E": (7.0, 1)}
