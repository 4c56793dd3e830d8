import random
import re
from itertools import combinations

import pytest

from tests.llm.brute_force import match_url_rule
from tests.llm.samples import documents
from tests.support import assert_rows_equal, collect_by_key
from tillwise.llm.queries import URL_LIST
from tillwise.llm.url_filter import classify_urls, mine_rules

LIST_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"
LONG_PATH = "/".join(first + second for first in "abcdefgh" for second in "abcde")


def make_labelled_urls() -> list[tuple]:
    """Generate synthetic URLs, labelled bad for the `scam` host or for `free` with `spins`, with 2% label noise."""
    rng, rows = random.Random(0), []
    for k in range(600):
        host = rng.choice(["free", "news", "shop", "scam"])
        topic = rng.choice(["spins", "sport", "cars"])
        is_bad = host == "scam" or (host, topic) == ("free", "spins")
        rows.append((f"https://{host}.test/{topic}/{k}", is_bad != (k % 50 == 0)))
    return rows


@pytest.fixture(scope="module")
def mined(spark):
    ignored_rows = [
        (None, True),
        ("https://news.test/x", None),
        *make_labelled_urls()[:100],
    ]
    return mine_rules(
        documents(
            spark, [*make_labelled_urls(), *ignored_rows], "url string, bad boolean"
        )
    )


def mine_rules_brute_force(rows: list[tuple], max_tokens: int = 3) -> list[tuple]:
    """Return the minimal high-confidence rules by counting each URL's token subsets up to `max_tokens` in size."""
    labels_by_subset = {}
    for url, is_bad in rows:
        parts = zip(("host", "path"), re.match(r"https://([^/]+)(.*)", url).groups())
        tokens = sorted(
            {
                f"{component}:{word}"
                for component, part in parts
                for word in re.findall("[a-z]+", part)
            }
        )
        for subset in (
            subset
            for size in range(max_tokens)
            for subset in combinations(tokens, size + 1)
        ):
            labels_by_subset.setdefault(subset, []).append(is_bad)
    strong_rules = {
        rule: labels
        for rule, labels in labels_by_subset.items()
        if sum(labels) >= max(5, 0.9 * len(labels))
    }
    n_bad = sum(is_bad for _, is_bad in rows)
    return [
        (list(rule), sum(labels) / n_bad, sum(labels) / len(labels))
        for rule, labels in strong_rules.items()
        if not any(
            subset in strong_rules
            for size in range(len(rule))
            for subset in combinations(rule, size)
        )
    ]


def test_mined_rules_are_minimal_high_confidence_token_sets(mined):
    expected = mine_rules_brute_force(make_labelled_urls())
    assert sorted(rule for rule, *_ in expected) == [
        ["host:free", "path:spins"],
        ["host:scam"],
    ]
    assert_rows_equal(mined.select("rule_tokens", "support", "confidence"), expected)


@pytest.mark.parametrize("max_tokens", [2, 3])
def test_finds_all_rules_with_long_urls_and_co_occurring_tokens(spark, max_tokens):
    # Synthetic URLs of 4 to 25 tokens. Bad URLs contain `aa`, `cc` and `ed`, or `bb` and `twin-sister`.
    rng = random.Random(1)
    words = [*LONG_PATH.split("/")[:24], "twin-sister"]
    rows = []
    for k in range(400):
        path = rng.sample(words, rng.randint(2, 22))
        is_bad = {"aa", "cc", "ed"} <= set(path) or {"bb", "twin-sister"} <= set(path)
        rows.append((f"https://site.test/{'/'.join(path)}/{k}", is_bad))
    expected = mine_rules_brute_force(rows, max_tokens)
    ground_truth_rules = [
        ["path:bb", "path:sister"],
        ["path:bb", "path:twin"],
        ["path:aa", "path:cc", "path:ed"],
    ]
    assert all(
        rule in [rule_tokens for rule_tokens, *_ in expected]
        for rule in ground_truth_rules[:max_tokens]
    )
    rules = mine_rules(
        documents(spark, rows, "url string, bad boolean"), max_tokens=max_tokens
    )
    assert_rows_equal(rules.select("rule_tokens", "support", "confidence"), expected)
    assert rules.filter("NOT array_contains(rule_tokens, key)").isEmpty()


def test_unseen_urls_must_match_all_rule_tokens_and_url_list_takes_precedence(
    spark, table, mined, any_group_size
):
    urls = [
        "http://FREE-stuff.io/a/spins",
        "http://free.io/cars",
        "http://a.io/spins",
        "http://scam.org/fr/1",
    ]
    results = collect_by_key(
        classify_urls(
            documents(spark, list(enumerate(urls)), PAGE_SCHEMA),
            table(LIST_SCHEMA, URL_LIST),
            mined,
        ),
        "page_id",
    )
    assert [results[k].verdict for k in range(4)] == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert results[0].rule_tokens == ["host:free", "path:spins"]


def test_uses_longest_list_match_for_edge_case_urls(spark, table, mined):
    urls = [
        "https://WWW.Example.NET/en/1?x=/de/#y",
        "https://example.net/EN/1",
        "https://example.net",
        "https://example.net?q=/en/",
        "https://badexample.net/en/",
        "https://example.com/de/",
        "https://example.com:80/de/",
        "https://ÄB.org/fr/é\n",
        "x://a://net/",
        "://net/",
        "example.net/en/",
        "http://" + "a." * 20_000 + "net/",
        "",
        None,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    classified_df = classify_urls(
        documents(spark, rows, PAGE_SCHEMA), table(LIST_SCHEMA, URL_LIST), mined
    )
    expected = [(page_id, *match_url_rule(url, URL_LIST)) for page_id, url in rows]
    assert_rows_equal(
        classified_df.select(classified_df.columns[:5]),
        [(*row[:4], row[4] or "allow") for row in expected],
    )


def test_block_takes_precedence_on_tie(spark, table, mined):
    url_list_df = table(
        LIST_SCHEMA,
        [("a.io", "/", "allow"), ("A.io", "/", "block"), (None, None, "allow")],
    )
    assert (
        classify_urls(
            documents(spark, [(1, "http://a.io/")], PAGE_SCHEMA), url_list_df, mined
        )
        .first()
        .verdict
        == "block"
    )


def test_long_urls_with_identical_tokens_do_not_cause_combinatorial_explosion(spark):
    rows = [(f"http://farm.test/{LONG_PATH}/{k}", True) for k in range(20)]
    rules = mine_rules(documents(spark, rows, "url string, bad boolean"))
    tokens = [
        "host:farm",
        "host:test",
        *(f"path:{word}" for word in LONG_PATH.split("/")),
    ]
    assert_rows_equal(rules.select("rule_tokens"), [([token],) for token in tokens])


@pytest.mark.parametrize("n_long", [2, 3, 5])
def test_counts_rule_support_across_long_and_short_urls(spark, n_long):
    # Synthetic URLs where `free` and `spins` are each less predictive than any token in the long path.
    rows = [
        *(
            (f"http://free.test/spins/{LONG_PATH * (k < n_long)}/{k}", True)
            for k in range(5)
        ),
        *((f"http://farm.test/{LONG_PATH}/{k}", k % 2 == 0) for k in range(20)),
        *((f"http://free.test/{LONG_PATH * (k < 2)}/{k}", False) for k in range(50)),
        *(
            (f"http://news.test/spins/{LONG_PATH * (k < 2)}/{k}", False)
            for k in range(50)
        ),
    ]
    rules = mine_rules(documents(spark, rows, "url string, bad boolean"))
    expected = [(["host:free", "path:spins"], 5 / 15, 1.0)]
    assert_rows_equal(rules.select("rule_tokens", "support", "confidence"), expected)


def test_empty_input_returns_no_rules_or_rows(spark, table):
    empty_rules = mine_rules(documents(spark, [], "url string, bad boolean"))
    assert empty_rules.collect() == []
    assert (
        classify_urls(
            documents(spark, [], PAGE_SCHEMA), table(LIST_SCHEMA, []), empty_rules
        ).collect()
        == []
    )
