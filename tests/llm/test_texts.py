"""The text operations on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tidepool.llm import (contamination, jaccard, packing, passages, personal_data, preferences, shards,
                          syncmers, toxicity, warc)
from tidepool.llm.folders import new_folder

from . import plain

DOCS = "doc_id long, text string, source string, extra string, score double"


def made_up(seed: int = 5, count: int = 120) -> list[tuple]:
    """Texts of invented words with copies, near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(count)]
    passage = " ".join(draw.choices(words, k=40))
    for place in range(0, count, 9):
        texts[place] = f"{texts[place]}\n{passage}  {texts[place][:50]}"
    for place in range(5, count, 10):  # near copies
        own = texts[place - 1].split(" ")
        own[len(own) // 2] = "Changed"
        texts[place] = " ".join(own)
    for place in range(7, count, 20):  # copies
        texts[place] = texts[3]
    texts += ["", " \t\n", "one", "ONE", "x" * 5000, "a b c d", "a  b\tc D", "word " * 3000, "\x00 \x1f nul"]
    rows = [(n, text, f"s{n % 3}", "e", 0.5) for n, text in enumerate(texts)]
    return [*rows, rows[4], (len(rows), None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


def pairs(rows):
    return [row[:2] for row in rows]


def test_near_duplicates(docs, rows):
    found = jaccard.near_duplicates(docs).drop("document").collect()
    assert sorted(map(tuple, found)) == sorted(plain.near_duplicates(pairs(rows)))


def test_texts_that_share_a_sentence(spark):
    draw = random.Random(14)
    shared = [f"s{n}" for n in range(20)]
    rows = []
    for doc in range(3000):  # made-up texts: some words of their own before, after or inside a shared sentence
        own, place = [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.randint(0, 5))], draw.choice([0, 10, 20])
        rows.append((doc, " ".join([*shared[:place], *own, *shared[place:]])))
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).drop("document").collect()
    assert sorted(map(tuple, found)) == sorted(plain.near_duplicates(rows))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_links_connect_what_the_full_product_connects(percent):
    draw = random.Random(percent)
    sets = [np.array(sorted(draw.sample(range(draw.choice([12, 40])), draw.randint(1, 11)))) for _ in range(300)]

    def groups(links):
        head = list(range(len(sets)))
        for one, other in links:
            old, new = head[one], head[other]
            head = [new if own == old else own for own in head]
        return {frozenset(n for n, own in enumerate(head) if own == group) for group in head}

    every = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
    links = jaccard.spanning_links(sets, percent)
    assert groups(links) == groups(every) and len(links) == len(sets) - len(groups(every))


def test_one_row_of_each_group_stays(docs, rows):
    kept = jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    heads = {doc if not count else head for doc, count, head in plain.near_duplicates(pairs(rows))}
    assert sorted(row.doc_id for row in kept.collect()) == sorted(heads)


def test_repeated_passages(docs, rows):
    found = passages.without_repeated_passages(docs).collect()
    assert sorted(map(tuple, found)) == sorted(plain.without_repeated_passages(pairs(rows)))


def test_repeated_passages_when_scans_deal_documents_differently(spark):
    def dealt(batches):
        """Made-up texts; document 2n + 1 repeats 2n, in the same task or another, anew in each scan."""
        for batch in batches:
            for task in batch["id"].to_pylist():
                context = TaskContext.get()
                draw = random.Random(f"{context.stageId()} {context.partitionId() - task}")
                own = [doc for doc in range(80) if (draw.randrange(2) if doc % 2 else 0) == task]
                texts = [" ".join(f"w{doc // 2}-{n}" for n in range(20)) + f" own{doc}" for doc in own]
                yield pa.RecordBatch.from_pydict({"doc_id": own, "text": texts})

    docs = spark.range(0, 2, 1, 2).mapInArrow(dealt, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_removed) for r in passages.without_repeated_passages(docs).collect())
    assert found == [(doc, 20 * (doc % 2)) for doc in range(80)]


@pytest.mark.parametrize("block_bytes", [4_000_000, 300])
def test_benchmark_hits(spark, docs, rows, block_bytes):
    items = [(1, rows[0][1]), (2, "A b, c d"), (10, rows[12][1].upper()), (3, None), (4, "?!"), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.benchmark_hits(docs, benchmark, block_bytes=block_bytes).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found) == sorted(
        plain.contamination(pairs(rows), items))
    texts = dict(pairs(rows))
    for row in found:  # offsets lead back to the words that were hit
        spans = [texts[row.doc_id][span.start:span.end] for span in row.spans]
        assert sum(len(plain.LETTERED.findall(span.translate(plain.LOWER))) for span in spans) == row.n_hit


def test_shards(docs, rows):
    written = shards.write_shards(docs, shards=4, bucket_bytes=5000).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in written))) == sorted(map(str, rows))
    slots = {n: sorted(r.slot for r in written if r.shard == n) for n in range(4)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_copies_of_one_row_are_spread_over_buckets(spark):
    rows = [(None, "the same text " * 4)] * 2000 + [(n, f"text {n}") for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    orders = []
    for parts in (3, 5):
        written = (shards.write_shards(docs.repartition(parts), shards=4, bucket_bytes=20_000)
                   .withColumn("task", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)))
        assert written.groupBy("task").count().agg(F.max("count")).first()[0] < 400
        orders.append([tuple(row) for row in written.orderBy("shard", "slot").drop("task").collect()])
    assert orders[0] == orders[1]
    assert sorted(map(str, (row[:2] for row in orders[0]))) == sorted(map(str, rows))


def test_archives_round_trip(spark):
    pages = [(1, "http://a.invalid/ x", "<p>é</p>" * 900), (2, None, "same"), (3, "u", "same"), (4, "u", None),
             (5, "u", ""), (6, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (None, "u", "no id")]
    path = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3),
                        path, segment_bytes=1000)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages) and all(r.complete for r in found.values())
    assert {n: r.refers_to for n, r in found.items() if r.record_type == "revisit"} == {2: 3, 4: 5}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert found[page].payload_digest == plain.payload_digest(payload)
        assert found[page].record_type == "revisit" or bytes(found[page].payload) == payload


def test_archived_records_have_the_headers_that_the_format_asks_for(spark):
    path = new_folder(spark, "archives")
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "u", "b" * 900)], "page_id long, url string, html string")
    warc.write_archives(pages, path, segment_bytes=300, date=dt.datetime(2026, 3, 2, 5))
    records = "\r\n".join(row.value for row in spark.read.option("lineSep", "\r\n").text(path).collect()).split("WARC/1.1\r\n")[1:]
    assert len(records) > 4
    for record in records:
        for header in ("WARC-Record-ID: <", "WARC-Date: 2026-03-02T05:00:00Z", "WARC-Type: ", "Content-Length: "):
            assert header in record
        assert ("WARC-Profile: http" in record) == ("WARC-Type: revisit" in record)


def test_damaged_framing_is_an_error():
    assert warc.unchunked(warc.chunked(b"x" * 10_000, 99)) == b"x" * 10_000
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("weights", [None, {"s0": 8, "s1": 1}])
def test_packing(docs, rows, weights):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.packed(docs, os.environ["TOKENIZER_DIR"], length=256, weights=weights).collect()
    lengths, texts = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == lengths.get(piece.sequence_id, 0)  # no gaps
        lengths[piece.sequence_id] = piece.offset + piece.length
        texts.setdefault((piece.doc_id, piece.start), []).append(bytes(piece.ids))
    assert all(size == 256 or size & (size - 1) == 0 for size in lengths.values())
    for doc, text in dict(pairs(rows)).items():
        if doc == rows[4][0]:
            continue  # a repeated row, whose copies may be cut at different places
        ids = b"".join(texts[key][0] for key in sorted(k for k in texts if k[0] == doc))
        want = [*exact.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert ids == b"".join(n.to_bytes(4, "little") for n in want)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_of_many_lines_without_blanks():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    exact, tokens = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.TokenIds(folder)
    draw = random.Random(6)
    lines = ["".join(draw.choices("ab,.{é\t\r\x1c\x85", k=draw.randint(0, 6))) for _ in range(100_000)]
    for text in ["\n".join(lines), "\n".join(f"row{n}" for n in range(100_000)), "\n" * 5000 + "x", "a.\nb\n\nc\n d\n"]:
        want = exact.encode(text, add_special_tokens=False).ids
        assert tokens.ids(text) == b"".join(n.to_bytes(2, "little") for n in want)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_of_columns():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    exact, tokens = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.TokenIds(folder)
    draw = random.Random(7)
    parts = [*"abZ'1.,!   \n\n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000é×ế漢”\u0301", "'s", "'ll", "<|endoftext|>"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(20_000))]
    column = pa.array(texts)
    for start in range(0, len(texts), 3000):
        for text, ids in zip(texts[start:], tokens.column(column.slice(start, 3000))):
            want = exact.encode(text or "", add_special_tokens=False).ids
            assert ids == b"".join(n.to_bytes(2, "little") for n in want), text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_distinct_piece_is_encoded_once():
    tokens = packing.TokenIds(os.environ["TOKENIZER_DIR"])
    encode, encoded = tokens.encode, []
    tokens.encode = lambda text: encoded.append(len(text)) or encode(text)
    for n in range(500):
        tokens.ids(f"some  words   with\n\n  wide gaps {n % 10}")
    assert sum(encoded) < 100


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_sequence_holds_the_target_proportions(spark):
    rows = [(n, "word " * (5 + n % 90), "ab"[n % 3 == 0]) for n in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = packing.packed(docs, os.environ["TOKENIZER_DIR"], length=512, weights={"a": 3, "b": 1}).collect()
    source, held = {row[0]: row[2] for row in rows}, {}
    for piece in pieces:
        own = held.setdefault(piece.sequence_id, {"a": 0, "b": 0})
        own[source[piece.doc_id]] += piece.length
    dry = min(n for n, own in held.items() if not all(own.values()))  # one source has run dry
    assert dry > 50
    assert all(abs(held[n]["a"] - 384) <= 1 for n in range(dry - 1))


def test_personal_data(spark):
    # invented addresses and numbers
    texts = ["mail a.b@c.example.org, a@b.c_d@e.f or x@y", "10.0.0.256 10.1.2.3.4 001.2.3.4", "+1 (555) 010-9999 +12",
             "card 4111 1111 1111 1111 and 4111111111111112", "é" * 9 + " q@w.er", "1" * 20_000, "", None,
             'token = "0123456789abcdef0123456789abcdef01234567"']
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.with_personal_spans(docs).withColumn(
        "masked", personal_data.masked(F.col("text"), F.concat("personal.certain", "personal.further")))
    for row in found.collect():
        for kind, form in forms.items():
            want = [m.span() for m in re.finditer(form, row.text or "")]
            if kind == "ip":
                want = [(a, b) for a, b in want if all(int(n) <= 255 for n in row.text[a:b].split("."))]
            if kind == "phone":
                want = [(a, b) for a, b in want if 8 <= sum(c.isdigit() for c in row.text[a:b]) <= 15]
            assert [(s.start, s.end) for s in row.personal.certain if s.kind == kind] == want
        if row.doc_id == 3:
            assert row.masked == "card [CARD] and 4111111111111112"


def test_fingerprints(spark, docs, rows):
    found = {r.doc_id: r for r in syncmers.edited_likeness(docs).collect()}
    texts = sorted({doc: text or "" for doc, text in pairs(rows)}.items())
    for place, (doc, text) in enumerate(texts):
        cut, after = len(text) // 4, texts[(place + 1) % len(texts)][1]
        if doc != rows[4][0]:  # a repeated row is followed by itself
            assert found[doc].edited == text[:len(text) - cut] + after[:cut]
        assert 0 <= found[doc].near_edited <= 1 and 0 <= found[doc].near_next <= 1
    assert found[7].fingerprint == found[3].fingerprint
    long = [r for r in found.values() if r.n_chars > 200 and len(set(r.edited.split())) > 20]
    assert sum(r.near_edited > 0.3 for r in long) > 0.9 * len(long)


def test_long_texts_that_share_a_passage_are_alike(spark):
    draw = random.Random(8)

    def words(count):
        return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(count)]

    passage, rows = words(60), []
    for doc in range(20):  # made-up texts of 2000 words with the passage at different places
        own = words(1940)
        own[97 * doc:97 * doc] = passage
        rows.append((doc, " ".join(own)))
    found = syncmers.edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(0.01 < row.near_next < 0.03 for row in found)  # 60 of 3940 words
    for row in found:  # anchors cover the whole text, in order
        places = [value >> 32 for value in row.fingerprint]
        assert places == sorted(set(places)) and places[0] == 0 and places[-1] > 3980


def test_an_inserted_character_changes_few_anchors_without_spaces(spark):
    draw = random.Random(4)
    text = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(500))  # made up, without meaning
    pair = spark.createDataFrame([(text, text[:9] + "x" + text[9:])], "one string, other string")
    alike = syncmers.likeness(syncmers.fingerprint(F.col("one")), syncmers.fingerprint(F.col("other")))
    assert pair.select(alike).first()[0] > 0.9


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(3)
    plain_words = ["".join(draw.choices("lmnopqrs", k=6)) for _ in range(300)]
    rows = []
    for doc in range(800):  # made-up insults, some disguised
        own = draw.choices(plain_words, k=40)
        if doc % 4 == 0:
            own[5:5] = [draw.choice(["grobble", "gr0bble", "GROBBLE", "zwackig", "zwасkig"])] * 2
        rows.append((doc, " ".join(own), int(doc % 4 == 0)))
    docs = spark.createDataFrame([row[:2] for row in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(d, t) for d, _, t in rows if d % 5] + [(9000, None)], "doc_id long, toxic int")
    lexicon = toxicity.learned_lexicon(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, lexicon).collect()}
    held = [(found[d], t) for d, _, t in rows if d % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    assert found[9000] == found[9001] == 0


def test_a_few_labels_are_enough(spark):
    draw = random.Random(12)
    plain_words = ["".join(draw.choices("lmnopqrs", k=6)) for _ in range(300)]
    said = [" ".join([*draw.choices(plain_words, k=20), *(["you", "stup1d", "İdiot"] if doc % 8 == 0 else []),
                      *draw.choices(plain_words, k=20)]) for doc in range(160)]  # made-up texts
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    for labelled in (0, 12, 60):
        labels = spark.createDataFrame([(doc, int(doc % 8 == 0)) for doc in range(labelled)], "doc_id long, toxic int")
        found = toxicity.toxicity_scores(docs, toxicity.learned_lexicon(docs, labels)).collect()
        assert [row.doc_id for row in sorted(found) if row.predicted] == list(range(0, 160, 8))


def test_learned_terms_and_exceptions(spark):
    draw = random.Random(13)
    plain_words = ["".join(draw.choices("lmnopqrs", k=6)) for _ in range(300)]
    rows = []
    for doc in range(600):  # made-up texts: "zik" insults, but not in "zik oil"
        said = {0: ["zik"], 1: ["zik", "oil"]}.get(doc % 5, [])
        rows.append((doc, " ".join([*draw.choices(plain_words, k=15), *said, *draw.choices(plain_words, k=15)]), int(doc % 5 == 0)))
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    lexicon = toxicity.learned_lexicon(docs, spark.createDataFrame([row[::2] for row in rows], "doc_id long, toxic int"), given=[])
    assert list(lexicon.terms) == ["zik"] or not lexicon.terms
    assert "zik oil" in lexicon.exceptions or not lexicon.terms


def test_exception_phrases():
    lexicon = toxicity.Lexicon({"idiot": 5.0}, ["idiot proof"])
    machine = lexicon.automaton()
    assert toxicity.strength(toxicity.folded("an 1d10t"), machine) > 0
    assert toxicity.strength(toxicity.folded("an Idiot-proof lid"), machine) == 0


def test_preference_pairs(spark):
    kind = "pair_id long, turn int, role string, text string"
    same = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "so?")]
    chosen = spark.createDataFrame([*same, (1, 3, "assistant", "A"), (2, 0, "user", None), (None, 0, "user", "x")], kind)
    rejected = spark.createDataFrame([*same, (1, 3, "assistant", "B")], kind)
    found = {r.pair_id: r for r in preferences.preference_pairs(chosen, rejected).collect()}
    assert set(found) == {1, 2} and found[1].common_turns == 3
    assert found[1].prompt.count("<|end|>") == 3
    assert [s.text for s in found[1].rejected if s.trained] == ["B\n<|end|>\n"]
    assert found[2].rejected == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [jaccard.near_duplicates(docs), passages.without_repeated_passages(docs), shards.write_shards(docs),
               contamination.benchmark_hits(docs, items), syncmers.edited_likeness(docs),
               personal_data.with_personal_spans(docs),
               toxicity.toxicity_scores(docs, toxicity.learned_lexicon(docs, labels))]
    assert [found.count() for found in results] == [0] * len(results)
