"""Threads rebuilt from quotations; all messages are made up for the test."""

import random

from paylens.llm import quoted_threads
from paylens.llm.quoted_threads import conversations, link_replies

SCHEMA = "scope string, message long, role string, text string"


def quote(text):
    return "\n".join((">" if line.startswith(">") else "> ") + line for line in text.split("\n"))


def test_replies_follow_what_they_quote(spark):
    first = "Where is the  report?\nI need it today."
    second = f"It is on the shared drive.\n\n{quote(first)}"
    third = f"{quote(second)}\nThanks, found it."
    fourth = "> i need it TODAY.\nSo do I."  # a part, in other case
    other = "Unrelated question?"
    rows = [("a", 1, "x", first), ("a", 2, "y", second), ("a", 3, "x", third), ("a", 4, "z", fourth), ("a", 5, "x", other), ("a", 6, "y", f"No.\n>{other}")]
    rows += [("b", 1, "x", other), ("b", 2, "y", f"> {other}\nYes.")]
    found = conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("scope", "thread", "position").collect()
    assert [(r["scope"], r["thread"], r["position"], r["message"], r["parent"]) for r in found] == [
        ("a", 1, 1, 1, None), ("a", 1, 2, 2, 1), ("a", 1, 3, 4, 1), ("a", 1, 4, 3, 2), ("a", 5, 1, 5, None), ("a", 5, 2, 6, 5), ("b", 1, 1, 1, None), ("b", 1, 2, 2, 1),
    ]
    assert [r["content"] for r in found] == [first, "It is on the shared drive.", "So do I.", "Thanks, found it.", other, "No.", other, "Yes."]


def test_deeper_quotations_link_where_the_message_between_is_missing(spark):
    rows = [
        ("s", 1, "x", "Who has the key?"), ("s", 2, "y", None), ("s", 3, "x", "> It was lost.\n>> Who has the key?\nThen call someone."),
        ("s", 4, "y", "Other news."), ("s", 5, "z", "> Then call someone.\n>>> Who has the key?\n>>> Other news.\nDone."),
        ("s", 6, "x", "> gone\n>> gone too\n>>> Other news.\nGood."),
    ]
    found = conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("message").collect()
    assert [(r["message"], r["thread"], r["parent"]) for r in found] == [(1, 1, None), (2, 2, None), (3, 1, 1), (4, 4, None), (5, 1, 3), (6, 4, 4)]


def test_long_threads_and_repeated_texts(spark):
    rows, before = [], ""
    for i in range(40):
        own = "same words" if i % 2 else f"turn {i}"
        rows.append(("s", i, "r", own + ("\n" + quote(before) if before else "")))
        before = own
    found = conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [(r["message"], r["parent"]) for r in found] == [(i, i - 1 if i else None) for i in range(40)]


def test_parents_equal_a_search_through_all_earlier_messages(spark, monkeypatch):
    monkeypatch.setattr(quoted_threads, "STRETCH", 4)
    draw, rows = random.Random(2), []
    for message in range(120):
        lines = [">" * draw.choice([0, 0, 1, 1, 2]) + f"line {draw.randrange(25)}" for _ in range(draw.randrange(6))]
        rows.append((draw.choice(["a", "b", None]), message, "r", "\n".join(lines)))
    want = {}
    for scope, message, _, text in rows:
        votes = {}
        for line in set(text.split("\n")):
            words, level = line.lstrip(">"), len(line) - len(line.lstrip(">"))
            holders = [m for s, m, _, t in rows if s == scope and m < message and words in t.split("\n")]
            if level and words and holders:
                votes[-level, max(holders)] = votes.get((-level, max(holders)), 0) + 1
        want[message] = max(((level, n, parent) for (level, parent), n in votes.items()), default=(None,))[-1]
    found = {r["message"]: r["parent"] for r in link_replies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == want and len(set(want.values())) > 20


def test_odd_rows(spark):
    rows = [("s", 1, None, None), ("s", 2, "r", ""), ("s", 3, "r", "> nobody wrote this"), (None, 1, "r", "a"), (None, 2, "r", "> a"), ("s", None, "r", "b"), ("s", 4, "r", "c"), ("s", 4, "r", "c")]
    rows.append(("s", 5, "r", "\n".join(f"line {k}" for k in range(20_000)) + "\n>c"))
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r["scope"] or "", r["message"] or 0, r["parent"], r["content"]) for r in conversations(frame).collect()), key=str)
    assert len(found) == len(rows)
    assert ("", 2, 1, "") in found and ("s", 3, None, "") in found and ("s", 1, None, None) in found
    assert [f[2] for f in found if f[1] == 5] == [4]
    assert conversations(frame.limit(0)).count() == 0
