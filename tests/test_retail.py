import itertools
import math
import random

from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.plans import retail as R
from tests.helpers import assert_matches_sql


def test_clean_matches_sql(spark, sf_small):
    assert_matches_sql(R.retail_lines_clean(spark, sf_small), R.RETAIL_LINES_CLEAN_SQL, sf_small)


def test_descriptions_match_sql(spark, sf_small):
    assert_matches_sql(R.stock_code_descriptions(spark, sf_small), R.STOCK_CODE_DESCRIPTIONS_SQL, sf_small)


def test_customer_summary_matches_sql(spark, sf_small):
    assert_matches_sql(R.customer_basket_summary(spark, sf_small), R.CUSTOMER_BASKET_SUMMARY_SQL, sf_small)


def test_approx_customers_close_to_exact(spark, sf_small):
    approx = {(r[0], r[1]): (r[2], r[3]) for r in R.approx_monthly_customers(spark, sf_small).collect()}
    lines = spark.read.parquet(f"{sf_small}/retail_lines.parquet").where("customer_id is not null")
    exact = lines.groupBy("country", F.trunc(F.to_date("invoice_date"), "month")).agg(
        F.count_distinct("customer_id"), F.count(F.lit(1))).collect()
    assert len(exact) == len(approx)
    for c, m, d, n in exact:
        got_d, got_n = approx[(c, m)]
        assert got_n == n
        assert abs(got_d - d) <= max(1, 0.10 * d)


def _brute_itemsets(basket_rows, min_support, min_baskets=2):
    n = len(basket_rows)
    need = max(math.ceil(min_support * n - 1e-9), min_baskets)
    counts = {}
    for items in basket_rows:
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= need}, n


def test_itemsets_and_rules_bruteforce(spark):
    # Made-up baskets of single-letter product codes.
    raw = [("1", "a"), ("1", "b"), ("1", "c"), ("2", "a"), ("2", "b"), ("3", "a"), ("3", "c"), ("3", "b"),
           ("4", "b"), ("4", "c"), ("5", "a"), ("5", "b"), ("6", "d"), ("7", "a"), ("7", "b"), ("7", "c")]
    lines = spark.createDataFrame([(b, i, 1) for b, i in raw] + [("6", "d", -1), ("2", "x", 0)],
                                  "inv string, code string, qty long")
    bk = B.baskets(lines, "inv", "code", "qty")
    sets, n = B.frequent_itemsets(bk, 0.3)
    got = {tuple(r["items"]): r["baskets"] for r in sets.collect()}
    basket_rows = [r["items"] for r in bk.collect()]
    want, n2 = _brute_itemsets(basket_rows, 0.3)
    assert n == n2 and got == want
    rules = B.association_rules(sets).collect()
    expected = 0
    for items in want:
        if len(items) >= 2:
            expected += 2 ** len(items) - 2
    assert len(rules) == expected
    for r in rules:
        s = want[tuple(sorted(r["antecedents"] + r["consequents"]))] / n
        assert math.isclose(r["support"], s)
        assert math.isclose(r["confidence"], s / (want[tuple(r["antecedents"])] / n))
    recs = B.rule_recommendations(B.association_rules(sets), rec_count=2).collect()
    assert all(r["seed_code"] != r["stock_code"] for r in recs)


def test_itemsets_count_repeated_codes_once(spark):
    baskets = spark.createDataFrame([("1", ["b", "a", "b"]), ("2", ["a", "b"]), ("3", ["a", "a", "c"])], "basket string, items array<string>")
    sets, n = B.frequent_itemsets(baskets, 0.5)
    assert n == 3 and {(tuple(r["items"]), r["baskets"]) for r in sets.collect()} == {(("a",), 3), (("b",), 2), (("a", "b"), 2)}


def test_country_jobs_run(spark, sf_small):
    sets = R.retail_frequent_itemsets(spark, sf_small)
    rows = sets.collect()
    supports = {tuple(r["items"]): r["support"] for r in rows}
    for items, s in supports.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert supports[sub] >= s
    rules = R.retail_country_rules(spark, sf_small)
    assert rules.count() >= 0
    R.retail_rule_recommendations(spark, sf_small).collect()


def _suggestions(baskets, rules, count=3):
    out = set()
    for name, items in baskets:
        best = {}
        for r in rules:
            if set(r["antecedents"]) <= set(items):
                for code in set(r["consequents"]) - set(items):
                    best[code] = max(best.get(code, 0), r["lift"])
        ranked = sorted(best.items(), key=lambda x: (-round(x[1], 9), x[0]))[:count]
        out |= {(name, i + 1, code, lift) for i, (code, lift) in enumerate(ranked)}
    return out


def test_basket_recommendations_equal_brute_force(spark, sf_small):
    for base, support in ((sf_small, 0.01), (sf_small, 0.004)):
        baskets = R.country_baskets(spark, base, "Nordavia")
        rules = B.association_rules(B.frequent_itemsets(baskets, support)[0], support).collect()
        got = {tuple(r) for r in R.retail_basket_recommendations(spark, base, min_support=support).collect()}
        assert got == _suggestions([tuple(r) for r in baskets.collect()], rules)


def test_basket_recommendations_on_made_up_baskets(spark):
    draw = random.Random(6)
    rows = [(str(i), sorted({c for c in "abcdefg" if draw.random() < 0.5} | ({"a", "b"} if i % 3 else set()))) for i in range(60)]
    baskets = spark.createDataFrame([r for r in rows if r[1]] + [("other", ["z"])], "basket string, items array<string>")
    rules = B.association_rules(B.frequent_itemsets(baskets, 0.1)[0])
    want = _suggestions([tuple(r) for r in baskets.collect()], rules.collect())
    got = {tuple(r) for r in B.basket_recommendations(baskets, rules).collect()}
    assert want and {(b, n, c, round(v, 9)) for b, n, c, v in got} == {(b, n, c, round(v, 9)) for b, n, c, v in want}
