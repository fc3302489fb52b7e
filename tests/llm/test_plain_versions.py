"""Secrets, shards and chat digests, each against a plain version of its rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

from marketlens.llm import chat, credentials, sharding
from tests.llm.rows import documents, odd_texts, words


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def plain_known(text: str) -> list[tuple[str, int, int]]:
    """Shapes of known secrets, found by trying every start in turn."""
    name = re.compile(r"password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
    found = []
    at = 0
    while at < len(text):
        end = at
        if key := name.match(text, at):
            rest = re.match(r"[\"']?\x20*[:=]\x20*[\"']?", text[key.end():])
            if rest:
                begin = end = key.end() + rest.end()
                while end < len(text) and re.match(r"[A-Za-z0-9+/_.=-]", text[end]):
                    end += 1
                if end - begin >= 8:
                    found.append(("assign", at, end))
                end = end if end > begin else at
        at = max(end, at + 1)
    for kind, start, chars, least in (
        ("access", "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 16), ("hex", "", "0123456789abcdef", 32),
    ):
        at = 0
        while at < len(text):
            end = at + len(start)
            if text.startswith(start, at):
                while end < len(text) and text[end] in chars:
                    end += 1
                if end > at + len(start) and end - at >= least:
                    found.append((kind, at, end))
                if end > at + len(start):
                    at = end
                    continue
            at += 1
    return sorted(found, key=lambda s: (s[1], credentials.KINDS.index(s[0])))


def plain_random(value: str) -> list[tuple[int, int]]:
    """Merged windows of a candidate string whose entropy, counted anew each time, is high enough."""
    spans: list[tuple[int, int]] = []
    for start in range(len(value) - credentials.WINDOW + 1):
        window = value[start:start + credentials.WINDOW]
        entropy = -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())
        least = next(bits for chars, bits in credentials.CLASSES if set(window) <= chars)
        if entropy >= least - 1e-9:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + len(window))
            else:
                spans.append((start, start + len(window)))
    return spans


def test_known_secrets_equal_a_plain_search(spark):
    # All credentials here are made up for the test.
    pick = random.Random(5)
    parts = [
        "password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "abcdefgh", "x.y/z+1", "AKIA",
        "AKIAABCDEFGH1234", "0123456789abcdef", "deadbeef", "é", "\n", "ſecret", "G", "toKen=",
    ]
    rows = odd_texts()[:13] + [(100 + i, "".join(pick.choices(parts, k=pick.randrange(1, 30)))) for i in range(400)]
    found = credentials.secrets(documents(spark, rows)).collect()
    got = Counter((r.doc_id, tuple(tuple(s) for s in r.found if s.kind != "entropy")) for r in found)
    want = Counter((i, tuple(plain_known(t or ""))) for i, t in rows)
    assert got == want
    assert sum(len(spans) for _, spans in want) > 200


def test_random_strings_equal_entropy_counted_anew():
    # Made-up strings, partly random and partly repetitive.
    pick = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    hits = 0
    for _ in range(300):
        value = "".join(
            "".join(pick.choices(pick.choice([letters, letters[-10:], "abcdef0123456789", "aZ9"]), k=pick.randrange(5, 40))) for _ in range(3)
        )
        want = [] if len(value) < credentials.WINDOW or credentials.harmless(value) else plain_random(value)
        assert list(credentials.random_spans(f" {value} ")) == [(s + 1, e + 1) for s, e in want]
        hits += len(want)
    assert hits > 100


def test_shards_keep_equal_texts_together(spark):
    rows = odd_texts()[:9] + [(2_000 + i, "") for i in range(300)]
    rows += [(3_000 + i, " ".join(words(i % 1_500, 40))) for i in range(4_500)]  # three documents have each text
    dealt = sharding.shards(documents(spark, rows), 8, together=0.05).collect()
    want = Counter((i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in dealt) == want
    places = defaultdict(set)
    for r in dealt:
        places[r.text_crc32].add(r.shard)
    assert all(len(shards) == 1 for shards in places.values())
    sizes = Counter()
    for r in dealt:
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 0.05 * sum(sizes.values()) / 8


def test_chat_digests_equal_those_of_the_turns(spark):
    # Made-up turns; those of the last conversation look like marks of chat templates.
    marks = "\\### Assistant: </turn> ok"
    chats = {
        1: [("user", "hello"), ("assistant", "a < b \\l"), ("user", ""), ("assistant", ""), ("assistant", " é \U0001f600")],
        2: [("system", "only rules")],
        -7: [("user", marks), ("assistant", marks)],
    }
    rows = [(i, n, role, text or None) for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat.summarize(chat.format_conversations(table)).collect()}
    assert got.keys() == chats.keys()
    for i, turns in chats.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (got[i].n_turns, got[i].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(loss), sha(loss))
        assert got[i].formatted_chars == len(chat.turn_template(turns))
