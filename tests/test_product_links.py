"""Product links against plain comparisons of all pairs, on made-up reviews and ingredient lists."""

import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from revlens.plans.product_links import also_reviewed_products_from, cheaper_alternatives_from


def four(x, y):
    return (Decimal(x) / Decimal(y)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_also_reviewed_equals_all_pairs(spark):
    r = random.Random(2)
    rows = [(r.randrange(60), f"P{int(r.paretovariate(0.6)) % 40}") for _ in range(900)]
    rows += [(99, f"P{i}") for i in range(40)] + [(None, "P1"), (5, None)]  # one author reviewed everything
    authors = defaultdict(set)
    for a, p in rows:
        if a is not None and p is not None:
            authors[p].add(a)
    want = set()
    for p in authors:
        shared = [(q, len(authors[p] & authors[q]), len(authors[p] | authors[q])) for q in authors if q != p]
        best = sorted((x for x in shared if x[1] >= 5), key=lambda x: (-x[1] / x[2], x[0]))[:5]
        want |= {(p, k + 1, q, n, four(n, m)) for k, (q, n, m) in enumerate(best)}
    reviews = spark.createDataFrame(rows, "author_id long, product_id string")
    for block in (7, 1000):
        assert {tuple(x) for x in also_reviewed_products_from(reviews, block=block).collect()} == want
    assert want and also_reviewed_products_from(reviews.limit(0)).count() == 0


def test_cheaper_alternatives_equal_all_pairs(spark):
    r = random.Random(3)
    names = [f"i{k}" for k in range(60)]
    rows = []
    for k in range(150):
        some = names[: r.choice([8, 60])]
        own = ["Water", *r.sample(some, r.randint(0, min(25, len(some))))]
        rows.append((f"P{k}", r.choice(["a", "b", None]), Decimal(r.choice([5, 5, 7, 12, 30])), " ,".join(own + own[:2]).replace("i1", "I1") + ", "))
    rows += [("Q1", "a", None, "Water"), ("Q2", "a", Decimal(1), None), ("Q3", "a", Decimal(1), " , ,"), ("Q4", "a", Decimal(1), "-Water: Ocean \t Mist")]
    sets = {p: (c, price, {" ".join(x.split()).lower() for x in text.split(",")} - {""}) for p, c, price, text in rows if c and price and text}
    want = set()
    for p, (c, price, own) in sets.items():
        near = [(q, len(own & other), len(own | other), price - less) for q, (d, less, other) in sets.items() if c == d and less < price and own & other]
        best = sorted(near, key=lambda x: (-x[1] / x[2], -x[3], x[0]))[:3]
        want |= {(p, k + 1, q, n, four(n, m), saved) for k, (q, n, m, saved) in enumerate(best)}
    products = spark.createDataFrame(rows, "product_id string, secondary_category string, price_usd decimal(8,2), ingredients string")
    for first in (1, 4):
        assert {tuple(x) for x in cheaper_alternatives_from(products, first=first).collect()} == want
    assert want and cheaper_alternatives_from(products.limit(0)).count() == 0


def test_ingredient_lists_are_not_sent_to_all_machines(spark):
    r = random.Random(4)
    rows = [(f"P{k:04}", "a", Decimal(r.randint(5, 900)), ",".join(f"i{i}" for i in r.sample(range(30), r.randint(9, 11)))) for k in range(300)]
    products = spark.createDataFrame(rows, "product_id string, secondary_category string, price_usd decimal(8,2), ingredients string")
    whole = cheaper_alternatives_from(products)
    cut = cheaper_alternatives_from(products, block=40)  # many blocks, one result
    assert {tuple(x) for x in whole.collect()} == {tuple(x) for x in cut.collect()}
    assert re.search(r"SortMergeJoin \[category#\d+, other_span#\d+, other_part#\d+\]", cut._jdf.queryExecution().executedPlan().toString())
