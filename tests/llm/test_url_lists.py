"""Test point-in-time URL list lookups against a per-capture event replay. All hosts are fictitious."""

import random
from datetime import date, timedelta

from stallhouse.llm.url_lists import (
    ACTIONS,
    with_block_status,
    build_validity_intervals,
)
from tests.llm.support import with_colliding_columns
from tests.support import collect_by_key, collect_rows


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def create_entries_df(spark, rows):
    dated_rows = [
        (name, entry, day(offset), action) for name, entry, offset, action in rows
    ]
    schema = "list_name string, entry string, listed_on date, action string"
    return with_colliding_columns(
        spark.createDataFrame(dated_rows, schema), "valid_to", "url"
    )


def create_captures_df(spark, rows):
    dated_rows = [(n, url, day(offset)) for n, (url, offset) in enumerate(rows)]
    captures_df = spark.createDataFrame(
        dated_rows, "n int, url string, fetched_at date"
    )
    return with_colliding_columns(captures_df, "day", "entry", "verdict", "capture")


def test_builds_validity_intervals_from_entries(spark):
    history = [
        (1, "block"),
        (1, "block"),
        (3, " Block"),
        (5, "remove"),
        (7, "remove"),
        (7, "allow"),
    ]
    history += [(9, "block"), (None, "remove"), (11, None), (12, "unheard of")]
    rows = [(None, "HTTP://*.A.test./x/", *event) for event in history] + [
        ("l", None, 1, "block")
    ]
    assert collect_rows(
        build_validity_intervals(create_entries_df(spark, rows)).drop("list_name")
    ) == [
        ("a.test/x", "allow", day(7), day(9)),
        ("a.test/x", "block", day(1), day(5)),
        ("a.test/x", "block", day(9), None),
    ]


def test_entries_match_normalized_urls_by_domain_and_path_prefix(spark):
    blocked = [
        "http://a.test",
        "HTTPS://me:pw@X.Y.A.TEST.:8080/p?q#r",
        "a.test/p",
        "//10.0.0.1/",
    ]
    blocked += [
        "http://b.test/ads/1",
        "http://b.test//%61ds",
        "http://b.test/x/../ads?y",
    ]
    blocked += ["http://[::1]:80/", f"http://{'x.' * 3000}a.test/{'y/' * 3000}"]
    allowed = [
        "http://nota.test",
        "http://a.test.other/",
        "http://c.test/a.test",
        "http://b.test/adsl",
    ]
    allowed += [
        "http://a.test@c.test/",
        "http://b.test/%zz",
        "http://1.10.0.0.1",
        "",
        "://",
        None,
    ]
    entries = [
        ("l", entry, 0, "block")
        for entry in ("a.test", "b.test/ads", "10.0.0.1", "[::1]")
    ]
    result = with_block_status(
        create_captures_df(spark, [(url, 1) for url in blocked + allowed]),
        create_entries_df(spark, entries),
    )
    assert collect_by_key(result, "url", "is_blocked") == {
        url: url in blocked for url in blocked + allowed
    }


def test_resolves_block_status_as_of_fetch_date(spark):
    rng = random.Random(8)
    host_paths = [
        (h, p)
        for h in ("a.test", "w.a.test", "b.test")
        for p in ("", "/x", "/x/y", "/z")
    ]
    events = [
        (
            rng.choice("kl"),
            rng.choice(host_paths),
            rng.randrange(30),
            rng.choice([*ACTIONS, "remove"]),
        )
        for _ in range(150)
    ]
    captures = [
        (rng.choice(host_paths), rng.choice([None, *range(-2, 33)])) for _ in range(600)
    ]

    def get_expected_status(host, path, fetch_day):
        state = {}
        for name, host_path, event_day, action in sorted(
            events, key=lambda e: (e[2], ACTIONS.index(e[3]))
        ):
            state |= (
                {(name, *host_path): action}
                if fetch_day is None or event_day <= fetch_day
                else {}
            )
        active_matches = [
            (
                len(entry_host),
                len(entry_path),
                action == "block",
                name,
                entry_host + entry_path,
            )
            for (name, entry_host, entry_path), action in state.items()
            if action != "remove"
            and host.endswith(entry_host)
            and path.startswith(entry_path)
        ]
        return (
            (*max(active_matches)[2:], "clash")
            if active_matches
            else (False, None, None, "clash")
        )

    result = with_block_status(
        create_captures_df(
            spark,
            [
                (f"http://{host}{path}", fetch_day)
                for (host, path), fetch_day in captures
            ],
        ),
        create_entries_df(
            spark,
            [(name, "".join(host_path), *rest) for name, host_path, *rest in events],
        ),
    )
    expected = {
        n: get_expected_status(*host_path, fetch_day)
        for n, (host_path, fetch_day) in enumerate(captures)
    }
    assert (
        collect_by_key(result, "n", "is_blocked", "list_name", "entry", "day")
        == expected
    )


def test_empty_tables(spark):
    unlisted_df = with_block_status(
        create_captures_df(spark, [("http://a.test", 1)]), create_entries_df(spark, [])
    )
    assert collect_rows(unlisted_df, "is_blocked") == [(False,)]
    assert with_block_status(
        create_captures_df(spark, []),
        create_entries_df(spark, [("l", "a.test", 0, "block")]),
    ).isEmpty()
