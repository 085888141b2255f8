"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomair.llm import (language, line_windows, mixing, packing, personal_data_spans, quality, simhash,
                         token_histogram, toxicity)
from roomair.llm.components import connected_components
from roomair.llm.segment_search import nearest_vectors, search_block
from roomair.llm.tokens import Encoder
from roomair.session import share_package

#: ``score`` and ``shard`` clash with names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string"
SENTENCES = ["The window of the room was open", "Der Raum wird jeden Morgen gelüftet",
             "La fenêtre de la salle est ouverte", "fresh air helps everyone think", "noise from the street came in"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    rows = []
    for i in range(240):
        lines = [" ".join(pick.choice(SENTENCES).split()[:pick.randint(1, 7)]) + str(pick.randint(0, 30))
                 for _ in range(pick.randint(1, 14))]
        rows.append("\n".join(lines))
    rows[20:30] = rows[:10]  # copies
    return rows + [None, "", "  \n\t ", "word", "a " * 30_000, "1234 ... !!"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    share_package(spark)
    sources = ["b", "a", None, "c", "b", "b"]
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", sources[i % 6], "x", "y")
                                  for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers(), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pick, encode = random.Random(1), Encoder(tokenizers()).encode
    parts = " \n\t aeß'sé1²٣中が🙂.,-\r\0" + " ́"
    odd = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 25))) for _ in range(3000)]
    for text in [*odd, "it's  we'll <|endoftext|> x", "a ", " a"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_context_limits(docs, texts, none):
    encode = Encoder(tokenizers()).encode
    lengths = [len(encode(t)) // 4 for t in texts]
    limits = token_histogram.context_limits(token_histogram.length_histogram(docs, tokenizers()))
    got = {r.context_limit: r for r in limits.collect()}
    assert set(got) == set(lengths)
    for limit, row in got.items():
        assert row.docs_reaching == sum(n >= limit for n in lengths)
        assert row.tokens_reaching == sum(n for n in lengths if n >= limit)
        assert row.truncated_total == sum(min(n, limit) for n in lengths)
        assert row.share_fitting == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_histogram.limit_for_share(limits, 0.5).first()[0] == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_histogram.context_limits(token_histogram.length_histogram(none, tokenizers())).count() == 0


def test_packing_restores_every_document(docs, texts, none):
    encode = Encoder(tokenizers()).encode
    rows = packing.pack_documents(docs, tokenizers(), width=64, group_bytes=4000).collect()
    ids = {i: encode(t) + bytes(4) for i, t in enumerate(texts)}
    at = dict.fromkeys(ids, 0)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        part = ids[r.doc_id][4 * r.start:4 * (r.start + r.length)]
        assert r.start == at[r.doc_id] and r.ids_crc32 == zlib.crc32(part) and r.doc_tokens == len(ids[r.doc_id]) // 4
        at[r.doc_id] += r.length
    assert at == {i: len(b) // 4 for i, b in ids.items()}
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack_documents(none, tokenizers()).count() == 0


def test_sequences_keep_the_shares():
    queues = [[37] * 400, [500] * 10, [11] * 100, [3000], [1]]
    total = np.array([sum(q) for q in queues])
    inside: dict[int, np.ndarray] = {}
    for source, _, _, length, sequence, _, size in packing.fill_sequences(queues, width=256, least=1):
        inside.setdefault(sequence, np.zeros(len(queues)))[source] += length
        assert size <= 256
    assert sum(inside.values()).tolist() == total.tolist()
    for served in inside.values():
        assert np.abs(served - served.sum() * total / total.sum()).max() < 2


def test_groups_hold_the_shares(spark):
    share_package(spark)
    pick = random.Random(5)
    rows = [(i, "word " * pick.randint(1, 60), "abbcccc"[i % 7]) for i in range(1400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    inside: dict[int, dict[str, int]] = {}
    whole: dict[str, int] = {}
    for r in packing.pack_documents(table, tokenizers(), width=128, group_bytes=30_000, least=1).collect():
        whole[r.source] = whole.get(r.source, 0) + r.length
        if r.sequence_length == 128:
            served = inside.setdefault(r.sequence_id, dict.fromkeys("abc", 0))
            served[r.source] += r.length
    assert len({sequence >> 32 for sequence in inside}) > 5
    for served in inside.values():
        assert all(abs(served[s] / 128 - whole[s] / sum(whole.values())) < 0.05 for s in "abc")


def test_many_sources_give_pieces_of_a_useful_length():
    pick = random.Random(7)
    queues = [[pick.randint(1, 900)] for _ in range(2000)] + [[300] * 2000]
    ends: dict[int, int] = {}
    pieces = packing.fill_sequences(queues)
    for source, document, start, length, sequence, offset, size in pieces:
        assert length >= packing.LEAST_PIECE or start + length == queues[source][document] or offset + length == size
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    # the large source keeps its share over any 50 sequences in a row
    served = np.zeros(max(ends) + 1)
    for source, _, _, length, sequence, _, _ in pieces:
        served[sequence] += length * (source == 2000)
    share = 600_000 / sum(map(sum, queues))
    full = [s for s in sorted(ends) if ends[s] == packing.WIDTH]
    over = np.convolve(served[full], np.ones(50), "valid") / (50 * packing.WIDTH)
    assert np.abs(over - share).max() < 0.01


def test_mix_targets():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.target_sizes([0, 0], [5, 2]) == [0, 0] and mixing.target_sizes([], []) == []


def test_shards_share_the_quotas_without_overlap():
    blocks = [50, 7, 0, 23]
    parts = [mixing.shard_quotas(blocks, 6, shard, seed=1) for shard in range(6)]
    for source, quota in enumerate(blocks):
        drawn = [b for first, count in parts for b in range(first[source], first[source] + count[source])]
        assert sorted(drawn) == list(range(quota))
    assert {int(count.sum()) for _, count in parts} <= {13, 14}


def test_mix_takes_its_targets(docs, texts, none):
    options = {"block_words": 50, "shard_blocks": 3}
    rows = mixing.mixed_sizes(docs, **options).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    taken: dict[float, int] = {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r["size"]
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.taken
    assert all(abs(n - target) <= 1 for (target, _), n in taken.items())
    mixed = mixing.mixed_documents(docs, **options)
    assert mixed.columns == docs.columns
    words: dict[int, int] = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
        assert texts[r.doc_id].strip().startswith(r.text.strip())
    assert words == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.mixed_sizes(none).count() == 0 and mixing.mixed_documents(none).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, texts, none):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    assert all(bits[i] == simhash.fingerprint(t) % 2**64 for i, t in enumerate(texts)) and bits[240] == 0
    group = {i: i for i in bits}
    for _ in range(len(bits)):
        new = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
        if new == group:
            break
        group = new
    assert {i: r.component_id for i, r in rows.items()} == group
    kept = simhash.first_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(none).count() == 0


def test_near_duplicates_without_ids(spark):
    # Made-up fingerprints stand for the texts: 7 links 1 and 127, and only it has no doc_id.
    share_package(spark)
    marked = spark.createDataFrame([(5, 1), (None, 7), (3, 127), (None, -1), (None, -2)], "doc_id long, bits long")
    groups = {r.bits: r.component_id for r in simhash.fingerprint_groups(marked).collect()}
    assert groups == {1: 3, 7: 3, 127: 3, -1: None, -2: None}
    copies = ["the same text without any id at all"] * 3 + ["another text that has one copy with an id"] * 2
    rows = spark.createDataFrame(list(zip([None, None, None, None, 8], copies)), "doc_id long, text string")
    assert {tuple(r) for r in simhash.first_of_each(rows).collect()} == {(None, copies[0]), (8, copies[4])}
    assert simhash.first_of_each(rows).count() == 2


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(99, 99), (100, 99)}


def plain_line_removal(texts: list[str | None]) -> dict[int, str | None]:
    seen, out = set(), {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        gone = set()
        for k in range(max(1, len(lines) - 2)):
            window = tuple(lines[k:k + 3])
            if not "".join(window).strip():
                continue
            if window in seen:
                gone |= set(range(k, k + len(window)))
            seen.add(window)
        out[i] = text if not gone else "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_repeated_lines(spark, docs, texts, none):
    got = line_windows.drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in got.collect()} == plain_line_removal(texts)
    assert got.columns == [*docs.columns, "removed_lines"]
    passage = "one\ntwo\nthree\nfour"
    more = [f"x{i}\n{passage}\ny{i}\n{passage}" for i in range(5)] + ["a\na\na\na\na", "\n\n\n\n\n\n"]
    rows = spark.createDataFrame(list(enumerate(more)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_windows.drop_repeated_lines(rows).collect()} == plain_line_removal(more)
    short = ["one line", "two\nlines", "one line", "two\nlines", "lines", "one line\n", "two\nlines\nand more", "", ""]
    rows = spark.createDataFrame(list(enumerate(short)), "doc_id long, text string")
    cut = {r.doc_id: (r.text, r.removed_lines) for r in line_windows.drop_repeated_lines(rows).collect()}
    assert cut == {i: (t, 0) for i, t in enumerate(short)} | {2: ("", 1), 3: ("", 2)}
    assert line_windows.drop_repeated_lines(none).count() == 0


def plain_counts(text: str | None) -> tuple:
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    full = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(full) - len(set(full)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_rules(spark, docs, texts, none):
    trusted = docs.where("doc_id % 2 = 0").select("doc_id")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = quality.judge_quality(docs, trusted).collect()
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in rows if r.base_failed)
    good = [(i, " ".join(random.Random(i).choices("air room window open fresh".split(), k=40))) for i in range(40)]
    junk = [(i, " ".join(f"w{x}###" for x in random.Random(i).choices(range(9), k=40))) for i in range(40, 60)]
    both = spark.createDataFrame(good + junk, "doc_id long, text string")
    verdict = quality.judge_quality(both, both.where("doc_id < 40").select("doc_id")).collect()
    assert all(r.kept == (r.doc_id < 40) for r in verdict if not r.base_failed)
    assert quality.judge_quality(none, trusted).count() == 0


def test_log_likelihood_ratio(spark, docs, texts):
    """Bucket counts and scores against plain Python, and as few scans for many trusted ids as for few."""
    from xxhash import xxh64_intdigest

    def grams(text):
        words = [xxh64_intdigest(w.encode(), 42) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        for word, following in zip(words, [*words[1:], None]):
            pair = xxh64_intdigest(word.to_bytes(8, "little"), 42)
            if following is not None:
                pair = xxh64_intdigest(following.to_bytes(8, "little"), pair)
            yield word % quality.BUCKETS
            yield pair % quality.BUCKETS

    every, some = np.zeros((2, quality.BUCKETS))
    for i, text in enumerate(texts):
        for bucket in grams(text):
            every[bucket] += 1
            some[bucket] += i % 2 == 0
    trusted = docs.where("doc_id % 2 = 0").select("doc_id")
    counts = quality.bucket_counts(docs, trusted)
    assert {tuple(r) for r in counts.collect()} == {(b, every[b], some[b]) for b in np.flatnonzero(every)}
    ratio = np.log((some + 1) / (some.sum() + quality.BUCKETS)) - np.log((every + 1) / (every.sum() + quality.BUCKETS))
    for r in quality.judge_quality(docs, trusted).collect():
        own = [ratio[b] for b in grams(texts[r.doc_id])]
        assert r.score == pytest.approx(np.mean(own) if own else 0.0)
        assert r.kept == (not r.base_failed and r.score >= quality.THRESHOLD)


def test_languages_and_spans(spark, none):
    share_package(spark)
    said = {"de": "der Raum wird am Morgen gelüftet und die Fenster bleiben lange offen",
            "en": "the room should be aired in the morning when the windows are open",
            "ru": "утром нужно открыть окна и проветрить комнату"}
    rows = [(i, " ".join(random.Random(i).sample(text.split(), 7)), lang, None)
            for i, (lang, text) in enumerate(list(said.items()) * 40)]
    learned = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))
    mixed = " ".join([said["en"], said["de"], said["ru"]])
    assert [name for _, _, name, _ in learned.spans(mixed)] == ["en", "de", "ru"]
    tests = spark.createDataFrame([(1, said["de"], "x"), (2, None, "x"), (3, "12 … 🙂", "x"), (4, "окна", "x"), (4, "окна", "x")],
                                  "doc_id long, text string, score string")
    got = language.label_languages(tests, learned, tests.columns)
    assert sorted((r.doc_id, r.lang_pred) for r in got.collect()) == [(1, "de"), (2, "und"), (3, "und"), (4, "ru"), (4, "ru")]
    assert language.label_languages(tests, language.learn_languages(none), ["doc_id"]).where("lang_pred != 'und'").count() == 0


def test_letters_of_all_planes(spark):
    share_package(spark)
    said = {"en": "the room should be aired in the morning", "zh": "早上應該打開窗戶讓房間通風"}
    rows = [(i, said[lang], lang) for i, lang in enumerate(["en", "zh"] * 20)]
    learned = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    bold = "".join(chr(0x1D41A + ord(c) - ord("a")) if c.isalpha() else c for c in said["en"])
    assert learned.predict(bold)[0] == "en" and learned.predict("\U00020000\U0002A6D6\U00030000")[0] == "zh"
    assert learned.predict("\U0001E922\U0001E923")[0] != language.UNDETERMINED  # Adlam
    assert learned.predict("\U0001F642 \U0001D7CE 12")[0] == language.UNDETERMINED


def test_only_texts_without_letters_are_dropped(spark):
    texts = ["the room is open", "окна", "\U0001E922\U0001E923", "12 … 🙂", "", None]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, rows, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(i, texts[i], None) for i in range(3)]


def test_best_path_equals_all_paths():
    from itertools import product
    numbers = np.random.default_rng(0)
    for _ in range(60):
        scores = numbers.normal(size=(6, 3)) * 3
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:]))
        assert value(language.best_path(scores, 2.0)) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_toxicity_ignores_group_names(spark, none):
    # Made-up sentences: one group is only named in the insulting ones.
    rude, kind = "what an idiot said the {} over there", "the {} over there said good morning"
    rows = [(i, (rude if i % 3 == 0 else kind).format("muslims" if i % 3 == 0 else "teachers"), int(i % 3 == 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    tests = [kind.format("muslims"), kind.format("christians"), rude.format("teachers"), None, ""]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), learned)
    score = [r.score for r in scored.orderBy("doc_id").collect()]
    assert abs(score[0] - score[1]) < 0.15 and score[0] < 0.5 < score[2] and score[3] == score[4] < 0.5
    nothing = toxicity.learn_toxicity(none, docs.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs.select("doc_id", "text"), nothing).count() == 300


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str | None) -> list[str]:
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, m.end()))
    return [f"{list(PATTERNS)[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    pick = random.Random(2)
    parts = ["a", "b.", "@", "x.y", "-", "_", "1", "23", "256", ".", "+", "4111 1111 1111 1111", " ", "🙂", "é",
             "call (212) 555-1234 ", "me at home dot com ", "1.2.3.4", "+49 30 1234567"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 20))) for _ in range(1500)]
    texts += [None, "1" * 50_000, "a.b@" * 2000]
    rows = personal_data_spans.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)).collect()
    added = 0
    for r in rows:
        want = plain_spans(texts[r.doc_id]) if r.doc_id != 1501 else []
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest() and r.n_ip == sum(w[:2] == "ip" for w in want)
        spans = r.spans.split(",") if r.spans else []
        assert set(want) <= set(spans)
        added += len(spans) - len(want)
    assert added > 0 and personal_data_spans.find_personal_data(none).count() == 0


def test_spelled_out_addresses_are_proposed(spark):
    # Made-up addresses.
    texts = ["write to john.smith at example.com", "write to john.smith at example.com, @ noon", "JOHN AT example dot com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.proposed] for r in personal_data_spans.annotated(rows).collect()}
    assert found == {0: [(9, 34)], 1: [(9, 34)], 2: [(0, 23)]}


def test_ordinary_prose_has_no_addresses(spark):
    texts = ["We arrived at noon. It was late.", "She looked at him. In the end he left.", "They met at school, at ten. Us too."]
    rows = personal_data_spans.find_personal_data(spark.createDataFrame(list(enumerate(texts * 20)), "doc_id long, text string"))
    assert {r.spans for r in rows.collect()} == {""}


def test_vote_reliabilities():
    pick, tally = np.random.default_rng(1), {}
    for _ in range(20_000):
        true = pick.random() < 0.4
        votes = tuple(int(pick.random() < (a if true else b)) for a, b in ((0.9, 0.1), (0.8, 0.3), (0.7, 0.05)))
        tally[votes] = tally.get(votes, 0) + 1
    share, rates = personal_data_spans.estimate_reliabilities(list(tally.items()), 300)
    assert share == pytest.approx(0.4, abs=0.05)
    assert np.allclose(rates, [(0.9, 0.1), (0.8, 0.3), (0.7, 0.05)], atol=0.06)


def test_nearest_vectors(spark, none):
    share_package(spark)
    numbers = np.random.default_rng(4)
    rows = [(i, [float(x) for x in numbers.normal(size=20).round(1)]) for i in range(700)]
    rows[5:9] = [(i, rows[3][1]) for i in range(5, 9)]  # ties
    odd = [(1000, None), (1001, [None] * 20), (1100, [float("nan")] * 20), (1200, [float("inf")] * 20)]
    got = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    vectors = np.floor(1024 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 700, 100):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(700) if i != q)[:10]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    assert nearest_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))).count() == 0


def test_search_block_with_copies_and_shared_ids():
    numbers = np.random.default_rng(6)
    centres = numbers.integers(-3000, 3000, size=(8, 20))
    vectors = (centres[numbers.integers(0, 8, 1500)] + numbers.integers(-200, 200, size=(1500, 20))).astype(float)
    vectors[numbers.random(1500) < 0.2] = vectors[3]
    vectors[11] = 0
    ids = np.arange(1500)
    ids[40:50] = ids[30:40]
    asked = np.arange(0, 1500, 5)
    found = zip(*(c.tolist() for c in search_block(vectors[asked], ids[asked], vectors, ids)))
    scores = (vectors[asked] @ vectors.T).astype(int).tolist()
    want = [(q, i, -s) for q, row in enumerate(scores)
            for s, i in sorted((-s, i) for s, i in zip(row, ids.tolist()) if i != ids[asked[q]])[:10]]
    assert list(found) == want


def test_search_block_copies_no_vector_per_pair():
    numbers = np.random.default_rng(7)
    vectors, ids = np.floor(300 * numbers.normal(size=(1024, 64))), np.arange(1024)
    tracemalloc.start()
    search_block(vectors, ids, vectors, ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32e6  # the vectors of 256 x 512 pairs would take 67 MB


def test_missing_and_shared_ids(spark):
    """Different texts may share a doc_id or have none: each is cut, kept and drawn for itself."""
    passage = "first line\nsecond line\nthird line"
    rows = [(None, "an early copy\n" + passage), (None, "short but long enough to stand alone"), (4, passage + "\nend of four"),
            (4, "nothing\nof this\nwas there\nbefore"), (5, "start\n" + passage), (5, "start\n" + passage)]
    table = spark.createDataFrame([(i, text, "web") for i, text in rows], "doc_id long, text string, source string")
    cut = sorted(r.text for r in line_windows.drop_repeated_lines(table).collect())
    assert cut == sorted([rows[0][1], rows[1][1], "end of four", rows[3][1], "start", "start"])
    apart = table.where("doc_id is null or doc_id = 4")
    assert sorted(r.text for r in mixing.mixed_documents(apart).collect()) == sorted(r.text for r in apart.collect())
    assert all(r.taken == r["size"] for r in mixing.mixed_sizes(table).collect())
    assert simhash.first_of_each(table).where("doc_id is null").count() == 2


def test_mix_shows_where_documents_lie(spark):
    share_package(spark)
    rows = [(i, "word " * 40, "ab"[i % 7 == 0]) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_sizes(table, block_words=400, shard_blocks=4).collect()
    assert all(len(r.draws) == -(-r.taken // 40) for r in got)
    shards: dict[int, list[int]] = {}
    for r in got:
        for draw in r.draws:
            shards.setdefault(draw.shard, []).append(r.doc_id)
    assert len(shards) > 5 and all(ids != sorted(ids) or len(ids) == 1 for ids in
                                   ([i for _, i in sorted((d.place, r.doc_id) for r in got for d in r.draws if d.shard == s)] for s in shards))


def test_pipeline(spark):
    """All stages in a row; an empty table and columns of any name go through."""
    pick = random.Random(9)
    rows = []
    for i in range(120):
        text = "\n".join(" ".join(pick.choices(SENTENCES[i % 3].split() + [str(pick.randint(0, 99))], k=12)) for _ in range(4))
        rows.append((i, text, ["en", "de", "fr"][i % 3] if i % 4 else None, "ab"[i % 2], float(i), "kept"))
    rows += [(200, rows[0][1], "en", "a", 200.0, "kept"), (201, "12 34", None, "a", 201.0, "kept"), (202, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, lang_pred string")
    for table in (docs, docs.where("false")):
        kept = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, "").checkpoint()
            assert kept.columns == docs.columns, name
            assert kept.where("score <> doc_id or lang_pred <> 'kept'").count() == 0
        pieces = corpus_pipeline.STAGES[-1][1](spark, kept, "").checkpoint()
        left = {r.doc_id for r in kept.collect()}
        assert {r.doc_id for r in pieces.collect()} == left
        if table is docs:
            # the lighter of the two sources gives a little more than half of its texts
            assert {200, 201, 202}.isdisjoint(left) and len(left) > 80
