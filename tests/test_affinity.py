import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_rows_equal
from tillwise.operators.affinity import association_rules, find_frequent_itemsets

LINE_SCHEMA = "invoice int, code string"


def test_association_rules_match_brute_force(table):
    rng = random.Random(0)
    codes = ["a", "A", "a ", "b", "c", "d", "é", "f", "g"]
    baskets = [rng.sample(codes, rng.randint(1, 4)) for _ in range(93)] + [
        codes[:5]
    ] * 7
    lines = [
        (invoice, code) for invoice, basket in enumerate(baskets) for code in basket
    ]
    counts = Counter(
        subset
        for basket in baskets
        for k in range(6)
        for subset in combinations(sorted(basket), k)
    )
    expected = []
    for itemset, n in counts.items():
        # 7 of 100 baskets exactly meets the minimum support, although 0.07 * 100 > 7 in floating point.
        for consequent in itemset * (len(itemset) > 1 and n >= 7):
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = n / counts[antecedent]
            expected.append(
                (
                    list(antecedent),
                    consequent,
                    n,
                    n / 100,
                    confidence,
                    confidence * 100 / counts[consequent,],
                )
            )
    lines_df = table(LINE_SCHEMA, [*lines, *lines[:40], (None, "a"), (500, None)])
    assert_rows_equal(
        association_rules(find_frequent_itemsets(lines_df, "invoice", "code", 0.07)),
        expected,
    )
    assert max(len(rule[0]) for rule in expected) == 4


@pytest.mark.parametrize("lines", [[], [(1, "a"), (1, "b"), (2, "a"), (2, "b")]])
def test_returns_no_rules_with_too_few_baskets(table, lines):
    assert_rows_equal(
        association_rules(
            find_frequent_itemsets(table(LINE_SCHEMA, lines), "invoice", "code")
        ),
        [],
    )


def test_rejects_zero_min_support(table):
    with pytest.raises(ValueError, match="minimum support"):
        find_frequent_itemsets(table(LINE_SCHEMA, []), "invoice", "code", 0)
