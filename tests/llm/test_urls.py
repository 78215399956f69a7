"""Test URL rules against handwritten cases, word segmentation against brute force, and the model on unseen hosts."""

import math
from itertools import combinations, pairwise, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from jamcast.llm import queries, urls
from tests.compare import assert_rows
from tests.llm.corpus import texts
from tests.tables import create_df

QUERY = queries.url_verdicts


def test_parses_and_classifies_edge_case_urls(result_on, odd_corpus):
    assert_rows(
        result_on(odd_corpus).drop(["log_odds"]),
        [
            *((page_id, "", "", None, "allow") for page_id in (1, 2, 3)),
            *[(4, "www.example.net", "/en/A", "example.net/en/", "allow")] * 2,
            (None, "example.net", "", None, "allow"),
            (5, f"{'a.' * 5000}org", f"/fr/{'x' * 20_000}", "org/fr/", "allow"),
            (6, "École.notexample.net", "/en/%ff", "net/", "block"),
            (7, "casino-win.example.org", "/es/", None, "block"),
            (8, "example.com", "", None, "allow"),
            (9, "a.example.com", "/de/", "example.com/de/", "block"),
        ],
    )


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_segmentation_finds_minimum_cost_split():
    rng = Random(5)
    costs = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.uniform(1, 9)
        for _ in range(30)
    }
    for name in ("".join(rng.choices("ab", k=8)) for _ in range(20)):
        splits = (
            [0, *boundaries, 8]
            for n_boundaries in range(8)
            for boundaries in combinations(range(1, 8), n_boundaries)
        )
        min_cost = min(
            sum(costs.get(name[start:end], math.inf) for start, end in pairwise(split))
            for split in splits
        )
        words = urls.segment(name, costs)
        assert "".join(words) == name and sum(map(costs.get, words)) == pytest.approx(
            min_cost
        )
    assert urls.segment("roadsqzx", {"roads": 9, "ads": 5}) == ["roads", "qzx"]


def test_model_generalizes_to_unseen_hosts_with_concatenated_words(spark):
    spam_words = "bonus lucky slots spin".split()
    benign_words = "city garden library news school".split()
    costs = urls.learn_word_costs(texts(spark, [" ".join(spam_words + benign_words)]))
    training_urls = [
        f"http://{first}casino{second}.com/{third}"
        for first, second, third in permutations(spam_words, 3)
    ]
    training_urls += [
        f"http://{first}{second}.com/"
        for first, second in permutations(benign_words, 2)
    ]
    training_urls += ["http://citynews.com/lucky/spin"] * 2000
    model = urls.train_url_model(
        create_df(spark, "url STRING", zip(training_urls)),
        urls.has_flagged_host("url", costs),
        costs,
    )
    expected_by_url = dict.fromkeys(
        ["http://luckyspin.org", "http://x.org/bonus%20slots"], "block"
    )
    expected_by_url["http://gardenschoolnews.org"] = "allow"
    verdicts_df = urls.with_verdict(
        create_df(spark, "url STRING", zip(expected_by_url)), model
    )
    assert_rows(verdicts_df.select("url", "verdict"), expected_by_url.items())

    tied_rules = [urls.Rule("allow", "a.org", "/"), urls.Rule("block", "org", "/x/")]
    single_class_model = urls.train_url_model(
        create_df(spark, "url STRING", zip(expected_by_url)), F.lit(False), costs
    )
    pages_df = create_df(
        spark, "url STRING", [("http://a.org/x/",), ("http://casino.com",)]
    )
    verdicts_df = urls.with_verdict(pages_df, single_class_model, tied_rules)
    assert_rows(
        verdicts_df.select("rule", "verdict"), [("org/x/", "block"), (None, "allow")]
    )
