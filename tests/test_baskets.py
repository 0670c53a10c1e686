"""Products bought together, with customers whose products are paired in several parts."""

from collections import Counter
from itertools import permutations

from tidemark.operators import baskets


def test_matches_counting_by_hand(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 3)
    orders = {"a": ["", "p1", "p2", "p3", "p4", "p5", "p6", "é"], "": ["p1", "p2"], "b": ["p2", "é", "p1"], "c": ["alone"]}
    rows = [(customer, product) for customer, products in orders.items() for product in products]
    counts = Counter(pair for products in orders.values() for pair in permutations(products, 2))
    want = set()
    for product in {p for p, _ in counts}:
        others = sorted((-n, other) for (p, other), n in counts.items() if p == product)
        want |= {(product, i + 1, other, -n) for i, (n, other) in enumerate(others[:4])}
    got = baskets.bought_together(spark.createDataFrame(rows, "customer_id string, product_id string"), k=4).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_purchases(spark):
    assert baskets.bought_together(spark.createDataFrame([], "customer_id string, product_id string")).isEmpty()
