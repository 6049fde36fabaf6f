"""Corpus operators over small tables of documents, held against brute force, round trips and held-out rows."""

from __future__ import annotations

import gc
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import types

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortloss.llm import batches, credentials, exact_dedup, language, mixing, near_join, packing, spot_signatures

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up(seed: int = 3) -> list[tuple]:
    """Made-up documents: prose with exact and near copies, a shared line, and odd rows."""
    draw = random.Random(seed)
    syllables = {"en": ["the", "ing", "ou", "sh", "th", "and", "er"], "de": ["sch", "ung", "ei", "der", "ich", "zu", "ö"]}
    rows, line = [], "this line stands in many texts and links none of them alone"
    for i in range(60):
        lang = "en" if i % 3 else "de"
        words = ["".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(draw.choice([3, 12, 90, 240]))]
        rows.append((i, " ".join(words) + (f". {line}." if i % 4 == 0 else "."), lang, f"s{i % 3}"))
        if i % 5 == 0:  # a chain of copies that drift apart
            for k in range(1, 4):
                words = [w if draw.random() > 0.012 else "changed" for w in words]
                rows.append((100 * k + i, " ".join(words) + ".", lang, "s0"))
        if i % 7 == 0:
            rows.append((1000 + i, rows[-1][1].replace(" ", "\n "), lang, None))
    rows += [(5000, None, None, None), (5001, "", "en", "s1"), (5002, " \t\n", None, "s1"), (5003, "$$ ## 12", "en", "s1"),
             (5004, "Two words", "en", "s1"), (5005, "two\nWORDS", "en", "s1"), (5006, "lone " * 5000, "en", "s1")]
    return [(*r, len(r[1] or "")) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("a column of the caller's")).repartition(5)


def test_common_shingles_are_counted_over_all_documents(spark):
    # Made-up texts of one shingle each: 30 that 16 documents share, 30 that 14 share, and 20,000 that stand alone.
    rows = [(f"shared by some others {i}",) for i in range(30) for _ in range(16)]
    rows += [(f"shared by too few {i}",) for i in range(30) for _ in range(14)] + [(f"this one stands alone {i}",) for i in range(20_000)]
    docs = spark.createDataFrame([(i, text) for i, (text,) in enumerate(rows)], "doc_id long, text string").coalesce(1)
    want = near_join.shingle_sets(pa.array([f"shared by some others {i}" for i in range(30)]), near_join.WIDTH)
    assert near_join.common_shingles(docs).tolist() == sorted(int(s[0]) for s in want)


def test_near_groups_match_brute_force(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_join.near_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert 0 < len(linked)


def test_sketch_keys_bound_the_difference():
    draw = np.random.default_rng(1)
    for size in (4, 9, 40, 700, 5000):
        base = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
        drop = len(base) // 9
        other = np.unique(np.concatenate([base[drop:], draw.integers(0, 2**63, drop, dtype=np.uint64)]))
        keys = [set(near_join.sketch_keys(s, np.zeros(len(s), bool)).tolist()) for s in (base, other)]
        assert keys[0] & keys[1]


def test_counting_holds_the_shingles_once():
    # Made-up hashes, of which three in a thousand occur three times.
    shingles = np.random.default_rng(2).integers(0, 2**63, 1_000_000, dtype=np.uint64)
    shingles[-2000:-1000] = shingles[-1000:] = shingles[:1000]
    want = sorted(shingles[:1000].view(np.int64).tolist())
    tracemalloc.start()
    try:
        counted = near_join._repeated(shingles)
        assert tracemalloc.get_traced_memory()[1] < shingles.nbytes / 2
    finally:
        tracemalloc.stop()
    assert counted.to_pydict() == {"s": want, "n": [3] * 1000}


def test_what_an_earlier_job_kept_can_go():
    made = []
    for _ in range(2):
        batches.kept("words", lambda: made.append(1))
    batches.forget()
    batches.kept("words", lambda: made.append(1))
    assert len(made) == 2


def test_fine_sketches_tell_large_texts_apart(spark):
    # Made-up sets around a size at which the fine sketch doubles.  Those that share 80 % may link; those that share half of that may not.
    draw = np.random.default_rng(3)
    rows = []
    for size in (100, 4096, 4500):
        base = draw.integers(0, 2**63, size, dtype=np.uint64)
        for share in (1.0, 0.8, 0.4):
            part = base[:math.ceil(size * share)]
            if share < 0.8:
                part = np.concatenate([part, draw.integers(0, 2**63, size - len(part), dtype=np.uint64)])
            x, y = ({"n": len(s), "fine": near_join._fine_bits(s).view(np.int64).tolist()} for s in (base, part))
            rows += [(share, x, y), (share, y, x)]
    pairs = spark.createDataFrame(rows, "share double, x struct<n int, fine array<bigint>>, y struct<n int, fine array<bigint>>")
    near = near_join._near("x", "y", near_join._as_long("x.fine", "y.fine"), near_join._as_long("y.fine", "x.fine"))
    assert [r.near for r in pairs.select(near.alias("near")).collect()] == [share >= 0.8 for share, *_ in rows]


def test_texts_of_a_key_meet_once_across_blocks(spark, monkeypatch):
    # Made-up texts with random bit sketches close to each other, at a few keys, one of which most of them have.
    monkeypatch.setattr(near_join, "BLOCK", 7)
    draw = random.Random(8)
    texts = {c: (c // 2, draw.choice([100, 110, 130]), [draw.getrandbits(1) << draw.randrange(63) for _ in range(near_join.WORDS)]) for c in range(60)}
    keys = {c: sorted({k for k in range(5) if draw.random() < (0.9 if k == 3 else 0.2)}) for c in texts}
    rows = [(k, c, *texts[c], keys[c][:near_join.FIRST_KEYS]) for c in texts for k in keys[c]]
    member = spark.createDataFrame(rows, "key bigint, content bigint, root bigint, n int, bits array<bigint>, head array<bigint>").repartition(4)
    got = sorted(tuple(r) for r in near_join._meetings(member).mapInArrow(near_join._candidates, "a bigint, b bigint").collect())

    def may_link(a: int, b: int) -> bool:
        (root, n, bits), (other, m, more) = texts[a], texts[b]
        apart = sum((x ^ y).bit_count() for x, y in zip(bits, more, strict=True))
        return root != other and bool(set(keys[a]) & set(keys[b])) and 100 * min(n, m) >= 80 * max(n, m) and apart * 180 <= (n + m) * 20

    assert got == [pair for pair in itertools.combinations(texts, 2) if may_link(*pair)] and len(got) > 100


def test_exact_copies_and_later_batches(spark, docs, rows):
    index = exact_dedup.new_index(spark)
    got = {r.doc_id: r for r in exact_dedup.find_copies(docs, index).collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), i))
    for text, members in groups.items():
        for _, i in members:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(members)[1], len(members), i == min(members)[1])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = spark.createDataFrame([(9000, rows[0][1] + " "), (9001, "a text of its own"), (9002, "a text  of its own")], "doc_id bigint, text string")
    again = {r.doc_id: r.keep_id for r in exact_dedup.find_copies(later, index).collect()}
    assert again == {9000: got[rows[0][0]].keep_id, 9001: 9002, 9002: 9002}
    assert index.entries().count() == len(groups) + 1


def test_language_on_held_out_rows(docs, rows):
    judged = language.identify(docs, language.training_sample(docs.where(~language.held_out())))
    got = {r.doc_id: r for r in judged.where(language.held_out()).collect()}
    known = {i: lang for i, text, lang, *_ in rows if i in got and lang and re.search("[a-z]{3}", text)}
    assert sum(got[i].lang_pred == lang for i, lang in known.items()) >= 0.95 * len(known) > 10
    everything = {r.doc_id: r for r in judged.collect()}
    assert {everything[i].lang_pred for i in (5000, 5001, 5002, 5003)} == {"und"}
    assert all(0 <= r.score <= 1 for r in everything.values()) and "digest" in judged.columns


def test_language_sample_has_no_copies(spark):
    # Made-up texts: one stands in most documents.
    texts = ["the same text again"] * 500 + [f"text {'abcdefghij'[i]}" for i in range(10)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    sample = language.training_sample(docs, rows=11)["en"]
    assert all(t in sample for t in texts) and sample.count("same") == 1


def test_suffix_automaton_finds_longest_phrases():
    text = "abracadabra arbiter"
    automaton = language.SuffixAutomaton(text)
    for word in ("abra", "cadarb", "xyz", "biterab", "a", "rraa"):
        count, at = 0, 0
        while at < len(word):
            size = max([n for n in range(1, len(word) - at + 1) if word[at:at + n] in text], default=1)
            at, count = at + size, count + 1
        assert automaton.phrases(word) in (count, count + (word[-1] not in text))


def test_budgets_fill_siblings_first(spark):
    # Made up for the test: x/a runs short, so its sibling x/b takes the rest before y does.
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 100), ("y", "c", 100)], "d string, s string, tokens bigint")
    got = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], {"d": {"x": 3.0}}, 80.0, 1).collect()}
    assert got == {"a": pytest.approx(10), "b": pytest.approx(50), "c": pytest.approx(20)}
    got = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], {"d": {"x": 3.0}}, 180.0, 1).collect()}
    assert got == {"a": pytest.approx(10), "b": pytest.approx(100), "c": pytest.approx(70)}


def test_categories_without_weight_leave_their_share_to_siblings(spark):
    # Made up for the test: x/a weighs nothing, so x can only supply what x/b has, and y takes the rest.
    leaves = spark.createDataFrame([("x", "a", 1000), ("x", "b", 10), ("y", "c", 100)], "d string, s string, tokens bigint")
    got = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], {"s": {"a": 0.0}}, 80.0, 1).collect()}
    assert got == {"b": pytest.approx(10), "c": pytest.approx(70)}


def test_loose_secrets_of_any_make_up_are_found(spark):
    # Made-up values: a digit behind many letters, a letter behind many digits, and runs without one of both.
    rows = [(1, "x" * 60 + "7", "a"), (2, "1" * 60 + "b", "a"), (3, "y" * 60, "a"), (4, "2" * 60, "a")]
    got = {r.doc_id: r.spans for r in credentials.scan(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got == {1: "loose:0:61", 2: "hex:0:61", 3: "", 4: "hex:0:60"}


def test_rows_and_columns_of_the_caller_survive(spark):
    # Made-up rows: columns with names that the operators use, ids that repeat with other texts, and equal rows.
    words = " ".join(f"w{i}" for i in range(60))
    texts = [(1, words), (2, f"{words} more"), (2, "a text of its own that no other row has at all"), (3, "short words here"), (3, "short  words here"), (3, "short  words here")]
    names = ["content", "score", "key", "root", "id", "row", "digest", "lang_pred", "group", "copies", "place"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), *[0.5] * len(names)) for i, t in texts], f"{SCHEMA}, {', '.join(f'{n} double' for n in names)}")
    labelled = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(tuple(r) for r in labelled.collect()) == sorted(tuple(r) for r in docs.collect())
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in once.collect()) == sorted([*texts[:3], texts[4]])
    apart = corpus_pipeline.drop_near_copies(spark, once, "")
    assert sorted((r.doc_id, r.text) for r in apart.collect()) == sorted([texts[0], texts[2], texts[4]])
    mixed = corpus_pipeline.mix_sources(spark, apart, "")
    assert docs.columns == once.columns == apart.columns == mixed.columns and {r.score for r in mixed.collect()} == {0.5}
    assert near_join.near_groups(docs).count() == len(texts)
    assert packing.pack(docs, TOKENIZER).where("offset = 0 and start = 0").count() > 0
    assert credentials.scan(docs).count() == exact_dedup.find_copies(docs, exact_dedup.new_index(spark)).count() == len(texts)


def test_mixture_takes_prefixes_up_to_the_budget(docs, rows):
    mixed = mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"lang": {"de": 2.0}}, fraction=0.5).collect()
    assert len(mixed) == len(rows)
    total, taken = sum(r.tokens for r in mixed), sum(r.tokens * r.copies for r in mixed)
    largest = max(r.tokens for r in mixed)
    leaves = {(r.lang, r.source) for r in mixed}
    assert 0.5 * total - 1 <= taken <= 0.5 * total + largest * len(leaves) and {r.copies for r in mixed} <= {0, 1, 2}


def test_best_cuts_match_brute_force():
    draw = random.Random(5)
    for _ in range(50):
        at = sorted({0, 30, *draw.sample(range(1, 30), 12), *range(0, 31, 6)})
        fee = [draw.choice([0, 1, 5]) for _ in at]

        def cost(cuts):
            return sum(8 - (b - a) + fee[at.index(b)] for a, b in itertools.pairwise(cuts))

        best = {0: 0}
        for j, b in enumerate(at[1:], 1):
            best[b] = min(best[a] + 8 - (b - a) + fee[j] for a in at[:j] if b - a <= 8)
        cuts = packing.best_cuts(np.array(at), np.array(fee), 8)
        assert cuts[0] == 0 and cuts[-1] == 30 and max(np.diff(cuts)) <= 8 and cost(cuts) == best[30]


def test_packed_tokens_are_freed():
    """A worker packs one partition after another, so nothing of a finished window may stay in memory."""
    encoder = types.SimpleNamespace(sentence_ends=np.array([7], np.uint32))

    def pack_one() -> int:
        stream = packing._Stream(encoder, 1024, 0)
        stream.add([1, 2], np.arange(200_000, dtype=np.uint32) % 50, np.array([0, 50_000, 200_000]))
        return sum(len(ids.as_py()) for batch in stream.windows(last=True) for ids in batch.column("token_ids"))

    assert pack_one() == 4 * 200_002
    tracemalloc.start()
    try:
        for _ in range(5):
            pack_one()
        gc.collect()
        assert tracemalloc.get_traced_memory()[0] < 200_000
    finally:
        tracemalloc.stop()


def test_packed_tokens_come_back(docs, rows):
    whole = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs, TOKENIZER, size=1024).collect()
    per_doc, windows = {}, {}
    for p in pieces:
        per_doc.setdefault(p.doc_id, []).append((p.start, p))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text, *_ in rows:
        ids = b"".join(bytes(p.token_ids) for _, p in sorted(per_doc[i], key=lambda x: x[0]))
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.doc_tokens == len(ids) // 4 for _, p in per_doc[i])
    for parts in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    tokens = sum(p.length for p in pieces)
    padded = sum(n if n & (n - 1) == 0 else 1024 for n in (sum(x for _, x in parts) for parts in windows.values()))
    assert padded < 1.1 * tokens  # a cut inside a sentence costs more than a few padded tokens


def test_fingerprints(docs, rows, spark):
    signed = docs.select("doc_id", "text", spot_signatures.signatures(F.col("text")).alias("s")).withColumn("f", spot_signatures.fingerprint(F.col("s")))
    prints = {}
    for r in signed.collect():
        prints.setdefault(r.text or "", set()).add(r.f)
    assert all(len(x) == 1 for x in prints.values()) and prints[""] == {""} and prints["$$ ## 12"] != prints["Two words"]
    pairs = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], list(range(100))), ([1], [])], "a array<bigint>, b array<bigint>")
    assert [r[0] for r in pairs.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0, 0.0]


def test_credentials_match_python_patterns(spark):
    # Made-up credentials, copied ones and near misses; none was ever valid.
    key, shared = "AKIA" + "Q7" * 8, "tok-5f0e2d9c1b7a48_example-99x"
    texts = [f"é password: '{'ab1' * 5}' {key} {'0af3' * 5}", "secret=api_key: ABCDEFGHIJKLMNOP", None, "", "token=short", f"run {shared} now",
             f"{shared} again", f"see {shared}", "only-here-1234567890-abcdef-zz", "API_KEY = " + "x" * 12 + " passwd=" + "deadbeef" * 3]
    docs = spark.createDataFrame([(i, t, f"o{i}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    got = {r.doc_id: r for r in credentials.scan(docs).collect()}
    patterns = [("assign", credentials.ASSIGN, 1, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(patterns)
                       for m in re.finditer(p.replace("(?i:password|passwd|secret|token|api_?key)", "(?i:password|passwd|secret|token|api_?key)"), text or "") if len(m[g]) >= n)
        base = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in spans)
        assert got[i].base == base and (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
    assert "loose" in got[8].spans and not any("loose" in got[i].spans for i in (5, 6, 7)) and got[5].n_examples == 1


def test_examples_of_one_owner_are_not_live(spark):
    # Made-up values, never valid: an example in many documents of one owner, and a key in a few, one of which repeats it.
    example, key = "tok-5f0e2d9c1b7a48_example-99x", "only-here-1234567890-abcdef-zz"
    rows = [(i, f"run {example} now", "docs") for i in range(30)] + [(100 + i, f"use {key} " * 8, "docs") for i in range(2)]
    got = {r.doc_id: r for r in credentials.scan(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all((got[i].n_live, got[i].n_examples, got[i].spans) == (0, 1, "") for i in range(30))
    assert all((got[i].n_live, got[i].n_examples) == (8, 0) for i in (100, 101))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_join.near_groups(none).count() == 0
    assert exact_dedup.find_copies(none, exact_dedup.new_index(spark)).count() == 0
    assert language.identify(none, language.training_sample(none)).count() == 0
    assert mixing.mix(none, {"lang": F.col("lang")}, {}).count() == 0
    assert packing.pack(none, TOKENIZER).count() == 0
    assert credentials.scan(none).count() == 0


def test_pipeline_sets_languages(spark, docs, rows):
    # Labels taken away or made wrong for the test.
    label = F.when(F.col("doc_id") % 10 == 1, None).when(F.col("doc_id") == 3, "en").otherwise(F.col("lang"))
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs.withColumn("lang", label), "").collect()}
    known = {i: lang for i, text, lang, *_ in rows if i % 10 == 1 and text and len(text) > 200}
    assert sum(got[i] == lang for i, lang in known.items()) >= 0.9 * len(known) > 3
    unlabelled = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert unlabelled.count() == len(got) == len(rows) - 4


def test_pipeline_stages(spark, docs, rows):
    kept, sizes = docs.select("doc_id", "text", "lang", "source", "n_chars"), [len(rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, "")
        assert kept.columns == columns
        kept = spark.createDataFrame(kept.collect(), SCHEMA)
        sizes.append(kept.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[1] == 4 and sizes[-1] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert packed.select("doc_id").distinct().count() == sizes[-1]
