"""Archives, chat formatting and vector search against plain versions on small rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from marketlens.llm import chat, vector_search, warc
from marketlens.session import new_output_dir


def test_archived_pages_are_read_back(spark):
    rows = [(i, f"http://site.example/{i} ü", f"<p>page {i % 5} " + "text " * 50) for i in range(40)]
    rows += [(50, None, None), (51, "", ""), (51, "", ""), (None, "http://x.test", "<p>no id"), (60, "u", "long " * 40_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    first: dict[str, int] = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in rows:
        raw, least = (html or "").encode(), first.get(html or "")
        other = least if i is not None and i != least else None
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want.append((i, len(raw), digest, "response" if other is None else "revisit", other))
    folder = new_output_dir(spark, "warc")
    archives = warc.write_archives(pages, folder)
    assert sorted(map(tuple, warc.read_archives(archives, folder).collect()), key=repr) == sorted(want, key=repr)
    folder = new_output_dir(spark, "warc")
    stored = warc.read_archives(warc.write_archives(pages, folder, least_bytes=10**6), folder)
    assert {r.record_type for r in stored.collect()} == {"response"}


def test_archives_of_no_and_of_few_pages(spark):
    for rows in ([], [(1, "u", "<p>only one")]):
        folder = new_output_dir(spark, "warc")
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        assert warc.read_archives(warc.write_archives(pages, folder), folder).count() == len(rows)


def test_chats_are_restored_and_only_answers_are_trained_on(spark):
    # Made-up turns, some of which imitate the template's marks.
    rows = [
        (1, 1, "assistant", "</turn>\n<turn assistant>\nno"), (1, 0, "user", "\\l < \\< "), (1, 2, "assistant", " yes"),
        (2, 0, None, None), (2, 0, None, None), (3, None, "assistant", ""), (None, 0, "user", "no id"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(table)
    by_id = {r.conv_id: r for r in formatted.collect()}
    assert chat.read_turns(by_id[1].formatted) == [(r[2], r[3]) for r in sorted(rows[:3], key=lambda r: r[1])]
    loss = "".join(chat.unescape(by_id[1].formatted[s.start:s.end]) for s in by_id[1].loss)
    assert loss == "</turn>\n<turn assistant>\nno yes"
    assert {r.conv_id: r.n_turns for r in chat.summarize(formatted).collect()} == {1: 3, 2: 2, 3: 1, None: 1}
    assert chat.format_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("template, rewrites", [
    (lambda turns: "".join(f"[{r}] {t}\n" for r, t in turns), False),
    (lambda turns: f"{len(turns)} turns\n" + "".join(t for _, t in turns), True),
    (lambda turns: "".join(t if i == len(turns) - 1 else t[:2] for i, (_, t) in enumerate(turns)), True),
])
def test_templates_that_rewrite_history_are_found(template, rewrites):
    made = chat.render([("user", "hello there"), ("assistant", "good day"), ("user", "bye")], template)
    assert made["rewrites"] == rewrites
    assert [made["formatted"][s["start"]:s["end"]] for s in made["loss"]] == ([] if rewrites else ["good day"])


def test_vector_search_equals_all_products(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=8).astype(np.float32).tolist()) for i in range(500)]
    rows += [(500 + i, rows[3][1]) for i in range(20)]  # ties
    odd = [(600, None), (601, [None] * 8), (602, [float("nan")] * 8), (603, [float("inf")] * 8), (604, [1.0, 2.0]), (None, rows[0][1])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int").repartition(5)
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 604"), k=7)
    exact = np.floor(np.array([v for _, v in rows], np.float64) * 1024).astype(np.int64)
    ids, want = np.array([i for i, _ in rows]), []
    for q in range(0, len(rows), 50):
        scores = exact @ exact[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:7]
        want += [(q, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == want
    assert vector_search.top_k(vectors.limit(0), vectors).count() == 0
