import random

import numpy as np
import pytest

from edgemeter.llm.boosting import fit_trees
from edgemeter.llm.url_filter import classify_urls, lexical_features, train_url_model
from tests.llm.support import make_random_text, uses_python_udf
from tests.support.rows import make_df, collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "test": "block",
}


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs. Blocked ones have a numbered host, many parameters or a .bad TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name, page = make_random_text(rng.random(), 2).split()
        kind = rng.randrange(8)
        host = f"{name}-{rng.randrange(10**5)}" if kind == 0 else name
        query = "&".join(
            f"{key}=1" for key in "abcde"[: 5 if kind == 1 else rng.randrange(3)]
        )
        tld = "bad" if kind == 2 else rng.choice(["com", "net"])
        rows.append((f"https://{host}.{tld}/{page}?{query}", kind < 3))
    return rows


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, [(None, True), ("http://a.com/", None)])
    )


def test_trees_learn_feature_interaction_and_predict_in_sql(spark):
    features = np.random.default_rng(0).random((3000, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(["x", "y"], features[:2000], labels[:2000].astype(float))
    predictions_df = make_df(
        spark, "x double, y double", features[2000:].tolist()
    ).select(trees.probability())
    assert (
        np.mean((np.array(predictions_df.collect())[:, 0] > 0.5) == labels[2000:])
        > 0.97
    )


def test_classifies_unseen_hosts_by_features_and_suffix_statistics(spark):
    model = train_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(1, 3000)),
        sample_rows=1500,
    )
    classified_df = classify_urls(
        make_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(2, 500)), model, {}
    )
    assert (
        np.mean(
            [(row.verdict == "block") == row.blocked for row in classified_df.collect()]
        )
        > 0.98
    )
    assert not uses_python_udf(classified_df)


def test_extracts_lexical_features(spark):
    url = "https://AA-b1.cc/x/y.html?a=1&b=%20#top"
    features = lexical_features(make_df(spark, "url string", [(url,)])).first().asDict()
    expected = {
        "host_depth": 2,
        "path_depth": 2,
        "host_hyphens": 1,
        "parameters": 2,
        "escapes": 1,
    }
    expected |= {"host_digit_ratio": 1 / 8, "host_entropy": 2.5, "extension_length": 4}
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_applies_longest_rule_matching_host_or_parent_domain(spark, untrained):
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://me@É.org:80/a\nb", "me@É.org:80", "/a\nb", None, "allow"),
        ("go?to=://a.test#://b.org/", "a.test", "", "test", "block"),
        (f"://org{long_path}", "org", long_path, "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    rows = [(n, case[0], 7) for n, case in enumerate(cases)]
    classified_df = classify_urls(
        make_df(spark, "fold int, url string, host int", rows), untrained, RULES
    )
    assert [row[1:-1] for row in collect_sorted_rows(classified_df)] == cases


def test_handles_empty_input_and_rejects_invalid_rule(spark, untrained):
    empty_df = make_df(spark, "url string", [])
    assert classify_urls(empty_df, untrained, RULES).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(empty_df, untrained, {"org/": "deny"})
