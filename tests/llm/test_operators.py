"""Each operator against a plain brute-force version on small rows, odd ones among them."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash

from cellwise.llm import chat, decontamination, licences, lines, pieces, privacy, quality, simhash, spots, warc
from cellwise.llm.texts import word_hash

# Texts made up for these tests: nulls, empty and wordless ones, repeated lines, long runs, personal data.
SHARED = "a line that stands in many of these texts"
TEXTS = [
    None, "", " \n\t", "!!! ...", f"first\n{SHARED}\nlast", f"{SHARED.upper()} \nother words", f"  {SHARED}\n{SHARED}", "é ü " * 30,
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", "write to a.b@mail.example.com or +49 (30) 1234567, from 10.0.0.1",
    "card 4111 1111 1111 1111 and 999.1.1.1", "under the Apache License and CC BY-NC", "word " * 3000, "1" * 20000,
]
DOCS = [(i, text) for i, text in enumerate(TEXTS + TEXTS[4:9])] + [(None, SHARED)]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns with names that operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in DOCS], "doc_id long, text string, id string, n_words int, row string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_repeated_lines_go_and_come_back(docs, nothing):
    index = lines.LineIndex(docs.sparkSession, shards=2)
    index.add(docs)
    holders = defaultdict(set)
    for i, text in DOCS:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\x0b\x0c\r").lower()].add(-1 if i is None else i)

    def kept(i, text):
        own = [(line, line.strip(" \t\n\x0b\x0c\r").lower()) for line in (text or "").split("\n")]
        return "\n".join(line for line, key in own if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == (-1 if i is None else i))

    got = {r.doc_id: r for r in index.rewrite(docs).collect()}
    assert {i: r.text for i, r in got.items()} == {i: kept(i, t) for i, t in DOCS}
    assert got[6].n_lines == 2 and got[6].n_dropped == 2 and got[6].row == "y"
    index.remove(docs.where("doc_id > 4 or doc_id is null"))
    assert {r.doc_id: r.text for r in index.rewrite(docs).collect()} == {i: t or "" for i, t in DOCS}
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_lines_stay_repeated_when_others_leave_a_filter_of_several_layers(spark):
    often, less = ([f"{kind} repeated line with the number {i}" for i in range(12_000)] for kind in ("still", "formerly"))
    both = [line for pair in zip(often, less) for line in pair]
    docs = spark.createDataFrame([(1, "\n".join(both)), (2, "\n".join(both)), (3, "\n".join(often)), (4, "\n".join(less))], "doc_id long, text string")
    index = lines.LineIndex(spark, shards=1)
    index.add(docs)
    index.remove(docs.where("doc_id = 4"))
    got = {r.doc_id: r.text.split("\n") for r in index.rewrite(docs.where("doc_id < 4")).collect()}
    assert got[1] == got[2] == less and got[3] == often


def test_cuckoo_layers_hold_what_was_put_in():
    layer, rng = lines.CuckooLayer(15), random.Random(1)
    held = []
    while layer.insert(*(key := (rng.getrandbits(60), rng.randint(1, 1 << 14)))):
        held.append(key)
    assert len(held) > 40 and all(layer.delete(*key) for key in held) and not layer.slots.any()


def test_shared_spans_equal_a_search_for_every_window(spark, nothing):
    rng = random.Random(1)  # few different words, so that everything repeats
    docs = [(i, " ".join(rng.choice("abcé"[: 2 + i % 3]) for _ in range(rng.randint(0, 60)))) for i in range(120)] + [(200, None)]
    items = [(i, " ".join(rng.choice("abcé"[: 2 + i % 3]) for _ in range(n))) for i, n in enumerate([0, 3, 7, 9, 12, 13, 14, 20, 40] * 2)] + [(99, None)]
    windows = defaultdict(set)
    for i, text in items:
        for k in range(max(1, len(words(text)) - 12) if words(text) else 0):
            windows[tuple(words(text)[k: k + 13])].add(str(i))
    got = {r.doc_id: r for r in decontamination.benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k: k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(found))
    assert decontamination.benchmark_hits(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_licence_places(docs, nothing):
    got = {r.doc_id: r for r in licences.licence_places(docs).collect()}
    assert {i: r.n_words for i, r in got.items()} == {i: len(words(t)) for i, t in DOCS}
    assert [(p.label, p.start, p.end, p.share) for p in got[11].places] == [("apache", 2, 4, 1.0), ("cc-by", 5, 7, 1.0), ("cc-by-nc", 5, 8, 1.0)]
    notice = licences.NOTICES[1].text.replace("free of charge", "wholly free of any charge")  # a changed copy is still recognised
    place, = licences.licence_places(docs.sparkSession.createDataFrame([(1, f"some words. {notice} more")], "doc_id long, text string")).first().places
    assert place.label == "mit" and 0.6 < place.share < 1 and place.start == 2
    assert licences.licence_places(nothing).count() == 0


def test_archives_with_records_inside_payloads(spark, tmp_path):
    magic = "WARC/1.0\r\n"
    inner = f"{magic}WARC-Type: response\r\nContent-Length: 7\r\n\r\n1234567\r\n\r\n"
    pages = [(i, f"u\r\n{i}", ["", "x" * i * 50, magic, inner + magic + "é" * i, "a\r\n\r\n" + magic * i, None][i % 6]) for i in range(40)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), str(tmp_path / "w"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        got = {int(r.record_id[len("<urn:page:"):-1]): r for r in warc.index_archives(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    latest = {html or "": i for i, _, html in pages}
    for i, _, html in pages:
        data = (html or "").encode()
        expected = len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if latest[html or ""] == i else "revisit"
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].type) == expected
    assert len(got) == len(pages)


def test_archives_of_both_versions_with_much_magic_and_damage(spark, tmp_path, monkeypatch):
    # Records made up for the test; the last one claims more than the file holds, and one payload claims a length beyond any number.
    def record(i, payload, version, length=None):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        return b"WARC/1.%d\r\nWARC-Type: response\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n" % (version, i, length or len(block)) + block

    payloads = [b"WARC/1.%d\r\n" % (i % 3) * (i * 7 % 60) + b"WARC/1.1\r\nContent-Length: " + b"9" * (i % 40) + b"\r\n\r\n" for i in range(120)]
    records = [record(i, p, i % 2) for i, p in enumerate(payloads)] + [record(120, b"WARC/1.0\r\nrest", 1, 10**17)]
    (tmp_path / "a.warc").write_bytes(b"\r\n\r\n".join(records))
    (tmp_path / "b.warc").write_bytes(b"")
    monkeypatch.setattr(warc, "STRETCH", 500)  # so that many records reach over several stretches
    got = {int(r.record_id[1:-1]): r for r in warc.index_archives(spark, str(tmp_path)).collect()}
    assert len(got) == 121
    for i, payload in enumerate([*payloads, b"WARC/1.0\r\nrest"]):
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "c.warc").write_bytes(b"")
    assert warc.index_archives(spark, str(tmp_path / "empty")).count() == 0


def test_simhash_groups_equal_all_pairs(spark, nothing):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    marks = np.concatenate([centres, *(centres ^ (np.uint64(1) << rng.integers(0, 64, 30).astype(np.uint64)) for _ in range(3))])
    for _ in range(3):
        marks = np.unique(np.concatenate([marks, marks[::3] ^ (np.uint64(1) << rng.integers(0, 64, len(marks[::3])).astype(np.uint64))]))
    frame = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "mark long")
    links = simhash.near_links(frame).collect()

    def groups(pairs):
        root = {int(m): int(m) for m in marks.view(np.int64)}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {m: find(m) for m in root}

    near = np.argwhere(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4)
    assert groups((r.src, r.dst) for r in links) == groups((int(marks.view(np.int64)[a]), int(marks.view(np.int64)[b])) for a, b in near)
    assert simhash.near_duplicates(nothing).count() == 0


def test_fingerprints_take_the_majority_of_each_bit(spark):
    rng = random.Random(10)
    texts = [rng.choice(" \t\n\x0b").join(rng.choice(["Río", "stone", "A", "b,", "winter"]) for _ in range(n)) for n in [0, 1, 2, 3, 4, 5, 6, 9, 40, 400] * 3]
    copies = [texts[9]] * 300  # one large group of equal texts
    rows = list(enumerate(texts + copies, 1000))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    for i, text in rows[:30]:
        own = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        own = re.findall(r"[^\x20\x09-\x0D]+", own)
        hashes = [xxhash.xxh64_intdigest(" ".join(own[k: k + 4]).encode(), 42) for k in range(max(1, len(own) - 3))] if own else []
        assert got[i].fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
    assert len(got) == 330 and {got[i].component_id for i in range(1030, 1330)} == {got[1009].component_id}


def test_simhash_of_odd_texts(docs):
    hashes = [xxhash.xxh64_intdigest(" ".join(["word"] * 4).encode(), 42)]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[12].fingerprint == f"{hashes[0]:016x}" and got[0].fingerprint == got[2].fingerprint == "0" * 16
    assert [got[i].component_id for i in (0, 1, 2, 14)] == [0, 0, 0, 4] and len(got) == len(DOCS)


def test_chat_turns_come_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", r"<\|im_end|> <\\|", "plain", None, "<", "a\nb<|br|>"]  # made up to break the template
    rows = [(c, t, role, text) for c in (1, None) for t, (role, text) in enumerate(zip(["user", "assistant", None, "a\nb", "assistant", "<|im_end|>"], texts))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(turns).withColumn("read", chat.parse("formatted")).collect():
        assert [(t.role, t.text) for t in r.read] == [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert r.formatted[r.turns[2].start:][: r.turns[2].length] == "plain" and r.formatted[r.turns[4].start] == "<"
        assert [t.trained for t in r.turns] == [False, True, False, False, True, False]


def test_digests_of_conversations_equal_plain_ones(spark):
    # Turns made up of control strings, escapes and characters beyond the basic plane.
    rng = random.Random(12)
    parts = ["<|im_start|>", "<|im_end|>", r"<\|", "<", "|", "\n", "😀", "é", "assistant", " ok ", "<|br|>"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", None]), rng.choice([None, "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))]))
            for c in [None, *range(60)] for t in range(rng.randint(1, 8))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    lengths = {r.conv_id: len(r.formatted) for r in chat.format_conversations(turns).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for c in got:
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in own if role == "assistant")
        assert tuple(got[c])[1:] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss), lengths[c])
    assert len(got) == 61 and chat.conversation_digests(turns.limit(0)).count() == 0
    # A mask that is one character off is noticed.
    formatted = chat.format_conversations(turns.where("conv_id = 1"))
    moved = formatted.selectExpr("conv_id", "formatted", "transform(turns, t -> named_struct('start', t.start + 1, 'length', t.length, 'trained', true)) turns")
    assert any(r.loss != r.text for r in chat.read_back(moved).collect())


def test_personal_data_and_words_that_reveal_it(spark, docs, nothing):
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in privacy.personal_data(docs).collect()}
    got = {i: [s for s in own if s[0] != "term"] for i, own in spans.items()}
    # Each entity here stands in one document only, which proves nothing about the words beside it.
    assert got == spans
    assert [(kind, TEXTS[9][a:b]) for kind, a, b in got[9]] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+49 (30) 1234567")]
    assert got[10] == [("card", 5, 24)] and got[13] == [] and len(got) == len(DOCS)
    # A name that only ever stands next to one address, in different sentences.
    about = [(i, f"{w} asked Quillfeather at q@mail.example.com about {w} matters") for i, w in enumerate(["spring", "summer", "autumn", "winter"])]
    corpus = spark.createDataFrame(about + [(i, "someone asked about other matters at length") for i in range(10, 60)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(corpus).collect()}
    assert "Quillfeather" not in clean[0] and "[email]" in clean[0] and "asked" in clean[0] and clean[10] == "someone asked about other matters at length"
    # Far from the address, more than once, and in two documents only.
    far = f"Quillfeather {'asked about other matters ' * 20} q@mail.example.com {'at length someone ' * 20} quillfeather"
    corpus = spark.createDataFrame([(1, far), (2, far + " matters")] + [(i, "someone asked about other matters at length") for i in range(10, 60)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(corpus).collect()}
    assert all("quillfeather" not in clean[i].lower() and clean[i].count("asked about other matters") == 20 for i in (1, 2))
    assert privacy.personal_data(nothing).count() == 0


def test_names_go_and_innocent_rare_words_stay(spark):
    # People, addresses and texts made up for the test.
    rng = random.Random(8)
    common = "the letter about a garden was sent to our house in winter with some bread".split()

    def around(*words):
        return " ".join(w for word in words for w in [rng.choice(common), rng.choice(common), word, rng.choice(common)])

    people = {f"p{i}@mail.example.com": f"Surname{i}x" for i in range(6)}
    rows = [around(name, mail, f"rareword{i}{k}") for k, (mail, name) in enumerate(people.items()) for i in range(4)]
    copied = around("plain", "copiedword", "office@mail.example.com", "othercopied", "plain")
    rows += [copied, copied + " with an ending", "so " + copied, around("Fennimore", "fennimore.q@mail.example.com", "onceword")]
    rows += [around("plain") for _ in range(300)]
    clean = [r.text for r in privacy.sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()]
    text = " ".join(clean)
    assert "Surname" not in text and "Fennimore" not in text and "@" not in text
    assert text.count("rareword") == 24 and text.count("copiedword") == text.count("othercopied") == 3 and "onceword" in text
    assert clean[-300:] == rows[-300:]


def test_personal_data_equals_plain_expressions(spark):
    # Adjoining, overlapping and failing matches, put together at random for the test.
    rng = random.Random(9)
    parts = ["a@b.c", "x.y@z", "@", "+", "+49 30 1234567", "4111 1111 1111 1111", "4111111111111112", "10.0.0.1", "1.2.3.256", ".", "-", " ", "7", "é", "0.0.0.0.0", "(", ") "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(400)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = privacy.find_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("kind is not null").collect()
    want = {(i, kind, m.start(), m.end()) for i, text in enumerate(texts) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])}
    assert {(r.id, r.kind, r.start, r.end) for r in found} == want and len(found) == len(want) > 100


def test_quality_on_held_out_documents(spark, nothing):
    rng = random.Random(5)
    plain = "the of and to in is that river stone cloud winter bread window garden letter".split()

    def text(i):
        own = [rng.choice(plain) for _ in range(80)]
        if i % 5 == 0:
            own[10:12] = ["grumblewort", "grumblewort"]  # an insult invented for the test
        own = " ".join(own) + "."
        return own.upper().replace(" ", "!! ") if i % 3 == 0 else own

    rows = [(i, text(i)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r for r in quality.judged_documents(docs, labels).collect()}
    assert judged.keys() == {*range(600), None} and {i for i, r in judged.items() if r.kept} == {i for i in range(600) if i % 3 and i % 5}
    assert all((r.toxicity > 0.5) == (i is not None and i % 5 == 0) for i, r in judged.items())
    assert {r.doc_id for r in quality.drop_poor_documents(docs, labels).collect()} == {i for i, r in judged.items() if r.kept}
    assert quality.judged_documents(nothing, labels).count() == 0


def test_voters_are_judged_by_their_agreement():
    rng = np.random.default_rng(6)
    truth = rng.random(20_000) < 0.3
    rates = [(0.95, 0.1), (0.8, 0.05), (0.7, 0.3), (0.9, 0.2)]  # how often each votes 1 on positives and on negatives
    votes = np.stack([np.where(rng.random(len(truth)) < 0.2, -1, rng.random(len(truth)) < np.where(truth, *r)) for r in rates], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    nothing = np.full(len(patterns), -1)
    prior, hit, false = quality.estimate_accuracies(patterns, nothing, counts)
    assert abs(prior - 0.3) < 0.03 and np.abs(np.stack([hit, false], axis=1) - rates).max() < 0.04
    given = quality.posterior(patterns, nothing, prior, hit, false)
    for pattern, p, n in zip(patterns, given, counts):
        if n > 300:  # the share of positives among documents with these votes
            assert abs(truth[(votes == pattern).all(axis=1)].mean() - p) < 0.1
    assert quality.posterior(patterns[:2], np.array([1, 0]), prior, hit, false).tolist() == [1, 0]


def test_corpus_evidence_adds_up_all_documents(spark):
    rows = [(f"the river is calm. it is number{i % 4} of the town.",) for i in range(400)] + [("LOUD|||WORD|||" * 9,)] * 200
    docs = spark.createDataFrame(rows, "text string")
    votes = {n: (np.full(n, 0.9), np.full(n, 0.1)) for n in (len(quality.QUALITY_RULES), len(quality.TOXICITY_RULES))}
    estimates = [(0.5, *v) for v in votes.values()]
    one, many = (quality.corpus_evidence(docs.repartition(n), estimates) for n in (1, 5))
    place = {w: int(np.uint64(h) >> np.uint64(64 - quality.HASH_BITS)) for w in ("river", "loud") for h in [word_hash(w)[0]]}
    assert (one == many).all() and one[0, place["river"]] > 1 and one[0, place["loud"]] < -1


def test_spots_of_equal_edited_and_other_texts(spark):
    text = "the river ran to the stone house and the garden of bread was in winter under a window"
    rows = [(1, text, text, "nothing here is like it at all"), (2, None, "", "x"), (3, text, text[:60] + " changed end of it", "")]
    got = {r.doc_id: r for r in spots.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")).collect()}
    assert got[1].near_edited == 1 and got[1].near_next == 0 and got[1].fingerprint == got[3].fingerprint
    assert got[2].fingerprint == "" and got[2].near_edited == 1 and 0 < got[3].near_edited < 1


def test_likeness_equals_that_of_plain_sets(spark):
    rng = random.Random(7)
    words = "the of and river stone house winter bread window garden cloud letter".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 5, 40, 3000]))) for _ in range(60)] + ["river stone house " + "of bread window garden " * 2]
    prints = spots.encode(pa.array(texts))
    sets = [set(np.frombuffer(base64.b64decode(x), np.uint32).tolist()) for x in prints.to_pylist()]
    order = rng.sample(range(len(texts)), len(texts))
    got = spots.likeness(prints, prints.take(pa.array(order))).to_pylist()
    want = [len(a & b) / len(a | b) if a | b else 1.0 for a, b in zip(sets, (sets[i] for i in order))]
    assert got == want and any(0 < x < 0.05 for x in want)  # a long text beside a short one has its true value too


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_documents_equal_a_comparison_of_all_pairs(spark, docs, nothing, least):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "of", "and"] * 40
    texts = []
    for length in (3, 8, 30, 100, 100, 400):
        text = [rng.choice(vocabulary) for _ in range(length)]
        for _ in range(14):  # each version changes or drops a few words of the one before
            texts.append(" ".join(text))
            for _ in range(max(1, length // 50)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            text = text[: max(1, len(text) - rng.choice([0, 0, length // 12]))]
    rows = [(i, t) for i, t in enumerate(texts + texts[:5] + [None, "", "!"])]
    rng.shuffle(rows)
    corpus = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    sets = {i: set(np.frombuffer(base64.b64decode(x), np.uint32).tolist()) for (i, _), x in zip(rows, spots.encode(pa.array([t for _, t in rows])).to_pylist())}
    want = {i: i for i in sets}
    near = [(a, b) for a in sets for b in sets if a < b and (len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]))]
    for _ in want:
        for a, b in near:
            want[a] = want[b] = min(want[a], want[b])
    got = {r.doc_id: r.class_id for r in spots.similar_documents(corpus, least=least).collect()}
    assert got == want and 5 < len(set(want.values())) < len(want) - 8
    if least == 0.8:
        assert spots.similar_documents(nothing).count() == 0
        odd = {r.doc_id: r.class_id for r in spots.similar_documents(docs).collect()}
        assert len(odd) == len(DOCS) and [odd[i] for i in (0, 1, 2, 3, 14, 18)] == [0, 0, 0, 0, 4, 8]


def test_n_best_pieces_equal_all_segmentations(spark):
    vocabulary = {"a": (0, -1.0), "b": (1, -1.5), "ab": (2, -1.7), "ba": (3, -2.0), "aba": (4, -3.1), "▁": (5, -1.0), "▁a": (6, -1.2), "▁▁": (7, -1.4)}
    model, rng = pieces.PieceModel(vocabulary, list(range(100, 356))), random.Random(2)

    def scores(text):
        if not text:
            return [0.0]
        return [(vocabulary[text[:j]][1] if text[:j] in vocabulary else model.unknown) + rest
                for j in range(1, len(text) + 1) if text[:j] in vocabulary or j == 1 for rest in scores(text[j:])]

    texts = ["".join(rng.choice("ab abé\n") for _ in range(rng.randint(1, 9))) for _ in range(200)]
    for text in texts:
        ids, best, _ = model.encode(text, 4)
        assert np.allclose(best, sorted(scores("▁" + text.replace(" ", "▁")), reverse=True)[:4])
        assert model.decode(np.frombuffer(ids, np.int32).tolist()) == text
    rows = pieces.encode_documents(spark.createDataFrame([(1, None), (None, "▁ ab\x00"), (2, "")], "doc_id long, text string"), model).collect()
    assert all(r.exact for r in rows) and {r.doc_id: r.n_pieces for r in rows}[1] == 0


def test_common_words_stay_whole(spark, tmp_path):
    rng = random.Random(4)
    common = "information about the weather station is there for every person who wants some".split()
    texts = [" ".join(rng.choice(common) for _ in range(12)) for _ in range(300)] + [None, "", " ", "  the  station ", "é\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    got = {r.doc_id: r for r in pieces.piece_encoding(spark, str(tmp_path)).collect()}
    assert all(got[i].exact and got[i].n_pieces == len(own.encode(texts[i])) == 12 for i in range(300))
    counts = pieces.count_pieces(spark.read.parquet(str(tmp_path / "documents.parquet")), own)
    assert counts == Counter(i for text in texts if text for i in own.encode(text))
