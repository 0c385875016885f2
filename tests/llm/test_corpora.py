"""Operators that compare documents, pages and conversations, against brute force."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import itertools
import random
import zlib

import pytest

from shopstream.llm import chats, decontamination, mixing, near_duplicates, token_store, warc
from shopstream.llm.components import connected_components
from shopstream.llm.shared import shared_folder


def documents(spark, rows):
    """Documents with one more column that operators must not stumble over."""
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, source string, size int")


def prose(draw: random.Random, count: int) -> list[str]:
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


def test_components_reach_the_smallest_id(spark):
    links = [(i + 1, i) for i in range(20, 60)] + [(5, 3), (9, 5), (7, 7), (100, 99), (100, 99)]
    found = {r.doc_id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 20 for i in range(21, 61)} | {5: 3, 9: 3, 100: 99}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", "few words", "FEW words", "few"]
    for size in (30, 80):
        first = prose(draw, size)
        texts.append(" ".join(first))
        for edits in (0, 1, 1, 2, 2, 3, 4, 6):
            copy = list(first)
            for place in draw.sample(range(size), edits):
                copy[place] = prose(draw, 1)[0]
            texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))) if (w := (t or "").lower().split()) else frozenset() for t in texts]
    named = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    named[i] = min(named[i], named[j])
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, texts[5], None)]
    for row in near_duplicates.near_duplicates(documents(spark, rows)).collect():
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), named[row.doc_id], named[row.doc_id] == row.doc_id)


def test_leaks_survive_replaced_words(spark):
    draw = random.Random(2)
    item, other = prose(draw, 40), prose(draw, 12)
    replaced = [w if i % 7 else "other" for i, w in enumerate(item)]
    half = [w if i % 2 else "other" for i, w in enumerate(item)]
    texts = [prose(draw, 50) + item + prose(draw, 9), prose(draw, 3) + replaced, half, item[:10] + prose(draw, 30), other, [w.upper() for w in item], item[:5]]
    rows = [(i, " ".join(t), None) for i, t in enumerate(texts)] + [(20, None, None), (None, " ".join(item), None)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "short")], "item_id bigint, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {0: [7], 1: [7], 4: [8], 5: [7]}


def test_seeds_meet_whatever_words_are_replaced():
    for size in range(decontamination.SPAN, decontamination.STRETCH + 1):
        places = [{at + step for step in mask} for at in range(size - decontamination.SPAN + 1) for mask in decontamination.MASKS]
        for replaced in itertools.combinations(range(size), size // 5):
            assert any(seen.isdisjoint(replaced) for seen in places)


def test_leaks_in_parts_of_long_items_equal_brute_force(spark):
    draw = random.Random(4)
    item, texts = prose(draw, 60), []
    for i in range(200):
        first = draw.randrange(37)
        part = item[first:first + 24]
        for place in draw.sample(range(24), i % 6):
            part[place] = "other"
        texts.append(prose(draw, i % 4) + part + prose(draw, i % 3))
    most = [max(sum(a == b for a, b in zip(item[k:k + 24], t[at:])) for k in range(37) for at in range(len(t) - 23)) for t in texts]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, [(i, " ".join(t), None) for i, t in enumerate(texts)]), benchmark).collect()
    assert {r.doc_id: r.matched_words for r in found} == {i: n for i, n in enumerate(most) if n >= 20}


def test_mix_reaches_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(prose(draw, draw.randrange(40))), draw.choice(["a", "b", "c", "c", "c", "c", None])) for i in range(600)]
    rows += [(1000, "lone words here", "d"), (1001, None, "e")]
    result = mixing.mix(documents(spark, rows))
    found = {r.doc_id: r for r in result.collect()}
    size, taken = collections.Counter(), collections.Counter()
    for i, text, source in rows:
        assert found[i].size == len((text or "").split()) and found[i].taken <= 3 * found[i].size
        size[source] += found[i].size
        taken[source] += found[i].taken
    weights = {"a": 1, "b": 2, "c": 3, "d": 1, "e": 2, None: 3}
    targets, free = {}, set(weights)
    while True:  # hand out by weight, take back what is over three times the source, again
        level = (sum(size.values()) - sum(targets.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * size[s]}
        targets |= {s: 3 * size[s] for s in over}
        free -= over
        if not over:
            break
    targets |= {s: level * weights[s] for s in free}
    for i, _, source in rows:
        assert found[i].source_size == size[source] and found[i].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)  # half a document
    assert {r.doc_id: r.taken for r in mixing.mix(documents(spark, rows[::-1])).collect()} == {i: r.taken for i, r in found.items()}
    copies = collections.Counter(r.doc_id for r in mixing.take_mix(documents(spark, rows)).collect())
    assert copies == {i: r.copies for i, r in found.items() if r.copies}


def test_mix_passes_over_documents_that_do_not_fit(spark):
    draw = random.Random(5)
    rows = [(10 * s + i, " ".join(prose(draw, draw.choice([3, 5, 20, 60, 400]))), f"s{s:02}") for s in range(40) for i in range(10)]
    source, short, left = {i: s for i, _, s in rows}, {}, collections.defaultdict(list)
    for r in mixing.mix(documents(spark, rows)).collect():
        short[source[r.doc_id]] = short.get(source[r.doc_id], r.target) - r.taken
        if r.copies == int(r.target / r.source_size):
            left[source[r.doc_id]].append(r.size)
    # One more document would miss the target by as much or more.
    assert all(2 * short[s] <= min(sizes) for s, sizes in left.items() if short[s] < sum(sizes))


def test_archives_return_what_was_written(spark):
    html = ["<p>é</p>", "same\r\n\r\nWARC/1.1\r\n", "same\r\n\r\nWARC/1.1\r\n", None, "", "last"]
    rows = [(i, None if i == 5 else f"http://example.org/{i} x\n", h) for i, h in enumerate(html)]
    folder = shared_folder(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        raw, original = (h or "").encode(), max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), digest)
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == original else ("revisit", original))
        assert found[i].payload == ((h or "") if i == original else None)


def test_damaged_payloads_show_in_size_and_digest(spark, scratch_dir):
    # A record made up for the test: its headers promise the payload "whole", of which "hole" is stored.
    digest = base64.b32encode(hashlib.sha1(b"whole").digest()).decode()
    body = b"HTTP/1.1 200 OK\r\n\r\nhole"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Target-URI: x\r\nWARC-Payload-Digest: sha1:{digest}\r\nX-Payload-Length: 5\r\nContent-Length: {len(body)}\r\n\r\n"
    with gzip.open(f"{scratch_dir}/one.gz", "wb") as file:
        file.write(head.encode() + body + b"\r\n\r\n")
    row = warc.read_archive(spark, scratch_dir, with_payload=False).first()
    assert (row.payload_bytes, row.payload_digest) == (4, base64.b32encode(hashlib.sha1(b"hole").digest()).decode())


def test_stored_tokens_keep_order_and_ids(spark):
    rows = [(i, t, None) for i, t in [(5, "five words are in here"), (1, None), (3, "three"), (3, "another three"), (None, "none")]]
    folder = shared_folder(spark, "token-test")
    token_store.write_tokens(documents(spark, rows), folder)
    stored = token_store.read_tokens(spark, folder).orderBy("place").collect()
    assert [r.doc_id for r in stored] == [None, 1, 3, 3, 5] and stored[1].tokens == [2]
    before = 0
    digests = token_store.token_digests(token_store.read_tokens(spark, folder)).orderBy("start").collect()
    for row, kept in zip(digests, stored):
        raw = b"".join(t.to_bytes(4, "little") for t in kept.tokens)
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (kept.doc_id, before, len(kept.tokens), zlib.crc32(raw))
        before += len(kept.tokens)


def test_only_maximal_conversations_are_rendered(spark):
    # Turns made up for the test.
    talk = [("user", "hello"), ("assistant", "hi"), ("user", None), ("assistant", "bye")]
    talks = {1: talk[:2], 2: talk, 3: talk, 4: talk[1:], 5: talk[:1], 6: [("user", "hello"), ("assistant", "other")], 7: [("user", str(i)) for i in range(600)]}
    rows = [(i, 10 * k, role, text, 1) for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 1, "user", "lost", 1)]
    found = chats.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place int")).collect()
    texts = {(r.conv_id, r.part): r.text for r in found}
    assert set(texts) == {(2, 0), (4, 0), (6, 0), (7, 0), (7, 1), (7, 2)}
    assert texts[2, 0] == "<|user|>\nhello\n<|assistant|>\nhi\n<|user|>\n\n<|assistant|>\nbye\n"
    assert texts[7, 2].startswith("<|user|>\n512\n") and texts[7, 2].endswith("\n599\n")


def test_maximal_conversations_equal_brute_force(spark):
    draw = random.Random(8)
    # Short conversations of few words, made up for the test, so that many continue or repeat others.
    talks = {i: [(draw.choice(["user", None]), draw.choice(["a", "b", None])) for _ in range(draw.randrange(1, 7))] for i in range(400)}
    rows = [(i, k, role, text) for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    found = chats.format_chats(spark.createDataFrame(rows * 2, "conv_id bigint, turn bigint, role string, text string")).collect()

    def plain(turns):  # a null text is an empty one, a null role another than "unknown" only in name
        return tuple((role or "", text or "") for role, text in turns)

    known = [(i, plain(t)) for i, t in talks.items()]
    kept = {i for i, t in known if not any(o[:len(t)] == t and (len(o) > len(t) or k < i) for k, o in known if k != i)}
    assert {r.conv_id for r in found} == kept and len(found) == len(kept) < 300


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [(1, "x", "y")]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    for result in (near_duplicates.near_duplicates(none), decontamination.find_leaks(none, benchmark), mixing.mix(none), chats.format_chats(turns)):
        assert result.count() == 0
