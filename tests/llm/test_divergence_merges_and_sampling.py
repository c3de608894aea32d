"""Source divergence, pair merges and target sampling against plain versions. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seawake.llm import target_sampling
from seawake.llm.pair_merges import TextCodec, decoded, encoded, encoding_digests
from seawake.llm.source_divergence import audit_sources
from seawake.llm.target_sampling import draw_towards, intern
from seawake.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, rank string, value string"
WORDS = [f"{a}{b}{c}" for a in ("Ba", "é", "stro", "x") for b in "aeiou" for c in ("n", "Rt", "l")]
ODD = [None, "", "   \n\t ", "12 34 ...", "a", "é à ü " * 400, "x" * 50_000, "one  two\n\n three ", "<|endoftext|> it's", "same text", "same text"]


def docs(spark, rows):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(*row, "r", "v") for row in rows], SCHEMA)


def plain_audit(rows, least_docs, most_terms):
    """The same figures from whole dictionaries, with Python's unbounded integers."""
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        held[lang].update(set(words))
        counts[lang, source].update(words)
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(own):
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        average = shares(whole)
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(average[t] - of[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and of[s][t] > average[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, most_terms)):
                result |= {(lang, s, part, name, -value, i) for i, (value, _, name) in enumerate(sorted(found)[:most], 1)}
    return result


@pytest.mark.parametrize("side, cell_terms", [(64, 8192), (3, 7)])
def test_divergences_match_whole_dictionaries(spark, side, cell_terms):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(WORDS, range(1 + i % 7, 61 + i % 7), k=draw.randint(1, 40))), draw.choice(["en", "de", None]),
             draw.choice(["hot"] * 5 + [None, "", "é", *"abcdefgh"])) for i in range(400)]
    rows += [(1000 + i, text, "en", "odd") for i, text in enumerate(ODD)] + [(2000, None, "zz", "a"), (2001, "few", "zz", "b"), (2000, None, "zz", "a")]
    got = audit_sources(docs(spark, rows), least_docs=12, most_terms=9, side=side, cell_terms=cell_terms).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_audit(rows, 12, 9)


def test_divergence_of_no_documents(spark):
    assert audit_sources(docs(spark, [])).count() == 0


def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path())


def test_merges_equal_the_library(spark):
    draw, reference, own = random.Random(2), library(), TextCodec(tokenizer_path(), remembered=50)
    parts = ["a", "the", " ", " ", "\n", "  ", "é", ",", "'s", "42", "\t", "ing", "日本語", "\x1c", "\x85", "<|endoftext|>", "<|endof", "\U0001F600", "ab" * 300]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(800)] + [t or "" for t in ODD]
    for first in range(0, len(texts), 50):
        some = texts[first:first + 50]
        for text, packed in zip(some, own.encode(some)):
            ids = reference.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(packed, "<u4").tolist() == ids
            part = ids[1::2]
            assert own.decode(np.array(part, "<u4").tobytes()) == reference.decode(part, skip_special_tokens=False)
    assert own.decode(np.array([4_000_000_000], "<u4").tobytes()) == ""


def test_encoding_round_trip(spark):
    table = docs(spark, [(i, text, None, None) for i, text in enumerate(ODD)])
    ids = table.select("text", encoded(F.col("text"), tokenizer_path()).alias("ids"))
    assert ids.where(decoded(F.col("ids"), tokenizer_path()) != F.coalesce("text", F.lit(""))).count() == 0
    for row in encoding_digests(table).collect():
        text = ODD[row.doc_id] or ""
        wanted = library().encode(text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(wanted), hashlib.sha256(np.array(wanted, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert encoding_digests(docs(spark, [])).count() == 0


def features(text, longest):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_counts(spark, longest):
    draw, buckets = random.Random(3), 50
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randint(1, 60))), None, None) for i in range(300)]
    rows += [(1000 + i, text, None, None) for i, text in enumerate(ODD)]
    wanted = [(i, " ".join(draw.choices(WORDS[:20], k=30)), None, None) for i in range(20)] + [(99, None, None, None)]
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for row in table for f in features(row[1], longest)[1]) for table in (rows, wanted))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    scores, entrants = {}, []
    for i, text, *_ in rows:
        words, found = features(text, longest)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
        entrants += [(-scores[i][2], i)] * (len(words) >= 20)
    ranks = {i: n for n, (_, i) in enumerate(sorted(entrants)[:25 * len(entrants) // 100], 1)}
    got = draw_towards(docs(spark, rows), docs(spark, wanted), percent=25, longest=longest, buckets=buckets).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (*scores[i], ranks.get(i)) for i in scores} and len(got) == len(rows)


def test_draw_from_odd_tables(spark):
    none = docs(spark, [])
    assert draw_towards(none, none).count() == 0
    same = docs(spark, [(7, "word " * 30, None, None)] * 5 + [(None, "word " * 30, None, None)] * 5)
    got = draw_towards(same, none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 11))


def test_equal_hashes_of_different_features_stay_apart(monkeypatch):
    import xxhash

    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda feature: len(feature))
    features = np.array([b"aa", b"bb", b"aa", b"c", b"bb", b"dd", b"c", None], object)[:-1]
    slots, holder = intern(features)
    assert [features[holder[s]] for s in slots] == features.tolist() and len(set(slots.tolist())) == 4
    assert target_sampling.FeatureBatch.of(["Aa bb, aa"], 1, 10).counts(10).sum() == 3
