import random
import re

import pytest

from halfspace.frames import create_small_dataframe
from halfspace.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.helpers import assert_same_rows, physical_plan


def reference_url_decision(url: str | None, rules: list[tuple]) -> tuple:
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


def test_deeply_nested_rules_match_brute_force_reference(spark):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "b", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/ü"], k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [
        "http://" + "".join(random_host_and_path()) + rng.choice(["", "?q=/x", "#/x"])
        for _ in range(2000)
    ]
    urls += [urls[0]] * 1000
    urls += [
        None,
        "",
        "no scheme.a/x",
        "://",
        "x://A.B?u=http://b/",
        "http://É.a/x\n",
        "http://u@a:80/",
        "s://.a/",
    ]
    pages = create_small_dataframe(spark, enumerate(urls), "id int, url string")
    actual = apply_url_rules(pages, create_small_dataframe(spark, rules, RULE_SCHEMA))
    assert sorted(actual.collect()) == [
        (i, url, *reference_url_decision(url, rules)) for i, url in enumerate(urls)
    ]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", physical_plan(actual))


def test_handles_duplicates_column_collisions_and_incomplete_rules(spark):
    long_path = "/" + "p" * 200_000
    rows = [
        ("http://x.org/a", 7, "old"),
        ("http://x.org/a", 7, "old"),
        (f"http://y.net{long_path}", None, None),
    ]
    rules = [
        ("ORG", None, "allow"),
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("net", "/", None),
        ("net", "/", "?"),
    ]
    pages = create_small_dataframe(spark, rows, "url string, row int, Verdict string")
    actual = apply_url_rules(
        pages, create_small_dataframe(spark, rules, RULE_SCHEMA), default="block"
    )
    assert actual.columns == ["url", "row", "host", "path", "rule", "verdict"]
    expected = [(7, "x.org", "/a", "org", "allow")] * 2 + [
        (None, "y.net", long_path, None, "block")
    ]
    assert_same_rows(actual.drop("url").collect(), expected)


@pytest.mark.parametrize("n_urls", [0, 1])
def test_empty_tables(spark, n_urls):
    pages = create_small_dataframe(spark, [("http://a/",)] * n_urls, "url string")
    actual = apply_url_rules(pages, create_small_dataframe(spark, [], RULE_SCHEMA))
    assert actual.collect() == [("http://a/", "a", "/", None, "allow")] * n_urls
