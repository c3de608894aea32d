"""Operators on texts against plain versions of the same rules. All texts are made up for the test."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from seawake.llm.contamination import contamination_report, find_contamination
from seawake.llm.edit_counts import CountTree, count_after_edits
from seawake.llm.importance import resample
from seawake.llm import text_links
from seawake.llm.packing import CAPACITY, assign_sequences, pack_documents
from seawake.llm.privacy import personal_data_report, sanitise
from seawake.llm.text_links import link_texts
from seawake.llm.token_files import encode_documents, read_token_files, token_index, write_token_files
from seawake.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, component_id long"
WORDS = [f"w{i}" for i in range(3000)]


def table(spark, texts, lang=None):
    """Documents with an extra column whose name operators also use."""
    return spark.createDataFrame([(i, t, lang, -1) for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def plain_ids(text):
    return encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


ODD = [None, "", "   \n\t ", "a", "é à ü " * 400, "x" * 50_000, "one  two\n\n three ", "<|endoftext|> it's", "same text", "same text"]


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(5)
    base = [[draw.choice(WORDS) for _ in range(n)] for n in (4, 5, 12, 40, 150, 600)]
    texts = list(ODD)
    for words in base:
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy).upper())

    def held(text):
        words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [held(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    for exact in (False, True):
        got = by_id(link_texts(table(spark, texts), exact=exact))
        assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
        assert [got[i].component_id for i in range(len(texts))] == group
    assert link_texts(table(spark, [])).count() == 0


def test_exact_search_finds_links_without_equal_slices(spark, monkeypatch):
    """The keys of all slices are made to differ, so only the exact search can find the pair."""
    words = WORDS[:60]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))]
    sketch = text_links.sketch_texts
    monkeypatch.setattr(text_links, "sketch_texts", lambda *given: sketch(*given).withColumn("slices", F.array("id")))
    assert [r.component_id for r in link_texts(table(spark, texts)).orderBy("doc_id").collect()] == [0, 1, 2]
    assert [r.component_id for r in link_texts(table(spark, texts), exact=True).orderBy("doc_id").collect()] == [0, 0, 2]


def test_sketches_differ_no_more_than_their_sets():
    draw = np.random.default_rng(3)
    for size, other in ((1, 1), (5, 6), (31, 33), (300, 290), (500, 520), (4000, 5000), (10, 100_000)):
        pool = np.unique(draw.integers(0, 1 << 63, size + other, dtype=np.uint64))
        a, b = pool[:size], np.union1d(pool[size // 5:size], pool[size:size + max(0, other - size)])
        apart = len(np.setxor1d(a, b))
        found = text_links.differing_bits(text_links.parity_bits(a), text_links.parity_bits(b))
        assert found <= apart and found % 2 == apart % 2
        assert text_links.differing_bits(text_links.parity_bits(b), text_links.parity_bits(a)) == found


def test_personal_data_places(spark):
    card = "4111 1111-1111 1111"
    texts = [*ODD, f"é mail a.b@x.example.com, 10.0.0.255 and 300.1.1.1; {card} or 4111 1111 1111 1112, +1 (555) 010-9999.",
             "a@b.c@d.e", "1.2.3.4.5.6.7.8", "1" * 40_000, "a." * 20_000 + "@b"]
    got = by_id(personal_data_report(table(spark, texts)))
    row, text = got[len(ODD)], texts[len(ODD)]
    found = [(k, text[int(a):int(b)]) for k, a, b in (x.split(":") for x in row.spans.split(","))]
    assert found == [("email", "a.b@x.example.com"), ("ip", "10.0.0.255"), ("card", card), ("phone", "+1 (555) 010-9999")]
    assert got[len(ODD) + 1].spans == "email:0:5" and got[len(ODD) + 2].n_ip == 2
    assert all(got[i].spans == "" for i in range(len(ODD)))
    clean = by_id(sanitise(table(spark, texts)))
    assert clean[len(ODD)].text == "é mail [EMAIL], [IP] and 300.1.1.1; [CARD] or 4111 1111 1111 1112, [PHONE]."
    assert [clean[i].text for i in range(len(ODD))] == ODD and clean[0].component_id == -1


def test_term_that_reveals_an_entity_is_removed(spark):
    draw = random.Random(1)
    filler = lambda: " ".join(draw.choice(["aa", "bb", "cc", "dd", "ee", "ff"]) for _ in range(40))
    texts = [f"{filler()} zorblax jo@x.example.com {filler()}" for _ in range(6)] + [filler() for _ in range(30)]
    clean = by_id(sanitise(table(spark, texts)))
    assert not any("zorblax" in r.text or "@" in r.text for r in clean.values())
    assert all(clean[i].text == texts[i] for i in range(6, 36))
    assert all("term:" in by_id(personal_data_report(table(spark, texts)))[i].spans for i in range(6))


def test_term_is_found_among_copies_and_in_equal_frames(spark):
    """The names and addresses are made up for the test."""
    draw = random.Random(7)
    filler = lambda: " ".join(draw.choice(["aa", "bb", "cc", "dd", "ee", "ff"]) for _ in range(40))
    copied = [f"{filler()} zorblax jo@x.example.com {filler()}" for _ in range(6)]
    framed = [f"{filler()} quimby Email: al@y.example.com Phone: none {filler()}" for _ in range(6)]
    once = f"{filler()} vexly bo@z.example.com {filler()}"
    texts = copied + copied[:1] * 40 + framed + [once] * 5 + [filler() for _ in range(30)]
    clean = [r.text for r in sanitise(table(spark, texts)).collect()]
    assert len(clean) == len(texts) and not any("zorblax" in t or "quimby" in t for t in clean)
    assert sum("vexly" in t for t in clean) == 5


def test_benchmark_windows(spark):
    items = spark.createDataFrame([(1, "One two, three four five six seven eight nine ten eleven"), (2, "tiny ITEM"), (3, None),
                                   (4, " ... "), (2, "tiny item")], "item_id long, text string")
    texts = [*ODD, "é: one TWO three four five six seven eight nine ten! tiny-item", "one two three four five six seven eight nine"]
    got = by_id(contamination_report(table(spark, texts), items))
    row = got[len(ODD)]
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (13, 12, 2, True)
    assert [texts[len(ODD)][s.start:s.end] for s in row.spans] == [texts[len(ODD)][3:]]
    assert sum(r.contaminated for r in got.values()) == 1 and got[0].n_words == 0


def test_large_benchmark_keeps_every_row(spark):
    items = spark.createDataFrame([(i, f"item{i} word{i}") for i in range(8)], "item_id long, text string")
    line = " ".join(f"item{i} word{i}" for i in range(8))
    docs = spark.createDataFrame([(1, line), (1, "é item3 word3"), (None, line), (None, "none"), (2, None)], "doc_id long, text string")
    split, whole = (sorted(map(str, find_contamination(docs, items, automaton_chars=n).collect())) for n in (40, 10_000))
    assert len(whole) == 5 and split == whole


def test_token_files_round_trip(spark, workdir):
    docs = table(spark, ODD).repartition(3)
    write_token_files(docs, workdir + "/tokens", tokenizer_path())
    stored = read_token_files(spark, workdir + "/tokens")
    assert {i: r.ids for i, r in by_id(stored).items()} == {i: plain_ids(t) for i, t in enumerate(ODD)}
    at = 0
    for i, row in sorted(by_id(token_index(stored)).items()):
        ids = np.array(plain_ids(ODD[i]), "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert encode_documents(table(spark, []), tokenizer_path()).count() == 0


def test_packing_is_gapless_and_tight(spark):
    draw = random.Random(2)
    texts = ODD + [" ".join(draw.choice(WORDS) for _ in range(draw.randint(1, 900))) for _ in range(200)]
    rows = pack_documents(table(spark, texts)).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, own = np.array(plain_ids(text), "<u4"), sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == CAPACITY for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= CAPACITY
    assert len(sequences) <= 1.03 * -(-sum(r.length for r in rows) // CAPACITY) + 1
    with pytest.raises(ValueError):
        assign_sequences(spark.range(1).withColumn("length", F.lit(5000).cast("long")), ["id"])


def test_edited_counts_equal_full_encoding(spark):
    draw, tokens = random.Random(3), encoder(tokenizer_path())
    parts = ["a", "the", " ", " ", "\n", "  ", "é", ",", "'s", "42", "\t", "ing"]
    for _ in range(300):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 900)))
        cuts = sorted(draw.sample(range(len(text) + 1), min(len(text) + 1, 2 * draw.randint(0, 5))))
        edits = [(a, b, draw.choice(parts)) for a, b in zip(cuts[::2], cuts[1::2])]
        edited = text
        for a, b, new in reversed(edits):
            edited = edited[:a] + new + edited[b:]
        tree = CountTree(text, tokens)
        tree.edit(edits)
        assert tree.total == len(plain_ids(edited)) - 1
    edits = "array(struct(0 as start, 1 as end, 'zz' as replacement), null, struct(9999999 as start, 1 as end, 'q' as replacement))"
    got = by_id(count_after_edits(table(spark, ODD).withColumn("edits", F.expr(edits)), tokenizer_path()))
    assert got[0].tokens_after == 0 and got[3].tokens_after == len(plain_ids("zz")) - 1


def test_abusive_texts_are_not_drawn(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(WORDS[:300]) for _ in range(80)) + (" grobnik" if i % 4 == 0 else "") for i in range(800)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 800, 2)] + [(1, None, 0), (1, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    drawn = set(by_id(resample(table(spark, texts), labels)))
    assert len([i for i in drawn if i % 4 == 0]) < 20 and len([i for i in drawn if i % 4]) > 560
    assert resample(table(spark, ODD), labels.limit(0)).count() == len(ODD)
    assert resample(table(spark, ODD), labels.limit(0), k=3).count() == 3
