import random
from datetime import timedelta

from pairsim.arrays import create_local_dataframe
from pairsim.llm.queries import url_decisions
from pairsim.llm.url_filter import apply_url_rules, build_validity_intervals
from tests.llm.support import with_conflicting_columns
from tests.support import at, collect_sorted_rows


def captures(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id BIGINT, url STRING, fetched_at TIMESTAMP"
    )


def entries(spark, rows):
    return create_local_dataframe(
        spark, rows, "rule STRING, action STRING, effective_at TIMESTAMP"
    )


def test_builds_validity_intervals_from_rule_changes(spark):
    changes = [
        ("Spam.example", "block", at(0)),
        ("spam.example", "block", at(0)),
        ("spam.example.", "remove", at(1)),
        ("spam.example", "remove", at(900)),
        ("spam.example", "ALLOW", at(900)),
        ("spam.example", "block", at(5000)),
        ("https://x.example/a/", "block", at(3)),
        ("y.example", "remove", at(3)),
        (None, "block", at(0)),
        ("", "block", at(0)),
        ("z.example", None, at(0)),
        ("z.example", "frown", at(0)),
        ("z.example", "block", None),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(entries(spark, changes)),
        "rule",
        "valid_from",
        "valid_to",
        "action",
    ) == [
        ("spam.example", at(0), at(1), "block"),
        ("spam.example", at(900), at(5000), "allow"),
        ("spam.example", at(5000), None, "block"),
        ("x.example/a", at(3), None, "block"),
    ]


def test_most_specific_active_rule_takes_precedence(spark):
    changes = [
        ("bad.example", "block", at(10)),
        ("bad.example", "remove", at(20)),
        ("blog.bad.example", "allow", at(12)),
        ("good.example/forum/spam", "block", at(0)),
    ]
    cases = [
        ("http://bad.example", at(9.999), False, None),
        ("http://bad.example", at(10), True, "bad.example"),
        ("HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z", at(19), True, "bad.example"),
        ("http://bad.example", at(20), False, None),
        ("http://notbad.example/?to=bad.example", at(15), False, None),
        ("http://bad.example@good.example/", at(15), False, None),
        ("http://blog.bad.example/", at(11), True, "bad.example"),
        ("http://blog.bad.example/", at(12), False, "blog.bad.example"),
        ("good.example/forum/spam/1", at(10**6), True, "good.example/forum/spam"),
        ("good.example/forum/spammer", at(1), False, None),
        (
            "http://" + "a." * 100_000 + "bad.example" + "/b" * 100_000,
            at(15),
            True,
            "bad.example",
        ),
    ]
    pages_df = captures(
        spark,
        [
            (page_id, url, fetched_at)
            for page_id, (url, fetched_at, *_) in enumerate(cases)
        ],
    )
    assert collect_sorted_rows(
        apply_url_rules(pages_df, entries(spark, changes)), "page_id", "blocked", "rule"
    ) == [
        (page_id, blocked, rule) for page_id, (_, _, blocked, rule) in enumerate(cases)
    ]


def test_urls_are_normalized_before_matching(spark):
    changes = [
        ("bad.example", "block", at(0)),
        ("bad.example/blog", "allow", at(0)),
        ("good.example/forum/old/../sp%61m", "block", at(0)),
        ("good.example/c++/100%", "block", at(0)),
    ]
    cases = {
        "http://b%61d%2Eexample/": True,
        "http://bad.example\\@good.example/": True,
        "http://bad.example/blog/../pills": True,
        "http://bad.example/blog/%2e%2E/pills": True,
        "http://bad.example/../../blog/a/b/c/../..": False,
        "http://good.example/forum/./%53pam/50%": True,
        "http://good.example/a/b/c/d/../../../../forum//spam": True,
        "http://good.example/forum/spam/a/b/../../../ham": False,
        "http://good.example/c%2B+/100%25": True,
        "http://good.example/c%20%20/100%": False,
        "http://good.example/%ff%-1%": False,
        "http://good.example" + "/a" * 100_000 + "/.." * 100_000 + "/forum/spam": True,
    }
    pages_df = captures(
        spark, [(page_id, url, at(1)) for page_id, url in enumerate(cases)]
    )
    decisions_df = apply_url_rules(pages_df, entries(spark, changes))
    assert collect_sorted_rows(decisions_df, "page_id", "blocked") == list(
        enumerate(cases.values())
    )


def test_skewed_host_with_frequent_rule_changes_matches_reference(spark, either_join):
    rng = random.Random(1)

    def random_timestamp():
        return at(0) + timedelta(
            microseconds=rng.choice([-1, 1]) * round(10 ** rng.uniform(0, 15.4))
        )

    hosts = ["hot.example"] * 3 + ["a.hot.example", "cold.example"]
    history = {
        (rng.choice(hosts), random_timestamp()): rng.choice(
            ["block", "allow", "remove"]
        )
        for _ in range(600)
    }
    pages = [
        (page_id, rng.choice(hosts), random_timestamp()) for page_id in range(3000)
    ]

    def is_blocked(host: str, fetched_at) -> bool:
        for rule in (host, host.removeprefix("a.")):
            prior_changes = [
                (ts, action)
                for (name, ts), action in history.items()
                if name == rule and ts <= fetched_at
            ]
            if prior_changes and max(prior_changes)[1] != "remove":
                return max(prior_changes)[1] == "block"
        return False

    changes_df = entries(
        spark, [(rule, action, ts) for (rule, ts), action in history.items()]
    )
    decisions = collect_sorted_rows(
        apply_url_rules(captures(spark, pages), changes_df), "page_id", "blocked"
    )
    assert decisions == [
        (page_id, is_blocked(host, fetched_at)) for page_id, host, fetched_at in pages
    ]


def test_url_decisions_match_reference_for_host_and_path_rules(spark, tmp_path):
    rng = random.Random(2)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join([*rng.choices(["a", "ba"], k=rng.randrange(3)), "site.example"])
        return host, "".join(rng.choices(["/x", "/xy", "/z"], k=rng.randrange(4)))

    history = {
        (random_host_and_path(), rng.randrange(100)): rng.choice(
            ["block", "allow", "remove"]
        )
        for _ in range(300)
    }
    pages = [
        (page_id, random_host_and_path(), rng.randrange(100)) for page_id in range(1000)
    ]

    def get_expected_decision(
        host: str, path: str, hour: int
    ) -> tuple[bool, str | None]:
        latest_actions = {
            rule: action
            for (rule, start_hour), action in sorted(history.items())
            if start_hour <= hour
        }
        matching_rules = [
            (len(domain), len(prefix), action == "block", domain + prefix)
            for (domain, prefix), action in latest_actions.items()
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ]
        return max(matching_rules)[2:] if matching_rules else (False, None)

    capture_rows = [
        (page_id, f"https://{''.join(url)}?page=1", at(hour))
        for page_id, url, hour in pages
    ]
    changes = [
        ("".join(rule), action, at(start_hour))
        for (rule, start_hour), action in history.items()
    ]
    captures(spark, capture_rows).write.parquet(f"{tmp_path}/captures.parquet")
    entries(spark, changes).write.parquet(f"{tmp_path}/url_rules.parquet")
    decisions = collect_sorted_rows(
        url_decisions(spark, str(tmp_path)), "page_id", "blocked", "rule"
    )
    assert decisions == [
        (page_id, *get_expected_decision(*url, hour)) for page_id, url, hour in pages
    ]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_tables(spark):
    url = "http://bad.example/"
    rows = [
        (None, url, at(1)),
        (1, None, at(1)),
        (2, "", at(1)),
        (3, url, None),
        (4, url, at(1)),
        (4, url, at(1)),
    ]
    pages_df = with_conflicting_columns(
        captures(spark, rows), "rule", "level", "labels", "blocked"
    )
    changes_df = with_conflicting_columns(
        entries(spark, [("bad.example", "block", at(0))]), "url", "day", "valid_to"
    )
    expected = [(None, True), (1, False), (2, False), (3, False), (4, True)]
    assert (
        collect_sorted_rows(apply_url_rules(pages_df, changes_df), "page_id", "blocked")
        == expected
    )
    assert (
        collect_sorted_rows(apply_url_rules(pages_df, entries(spark, [])), "blocked")
        == [(False,)] * 5
    )
    assert apply_url_rules(captures(spark, []), changes_df).count() == 0
