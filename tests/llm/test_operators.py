"""The text operators against brute-force versions, on small rows with odd ones among them."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from surveylake.llm import (
    collision_join,
    dart_minhash,
    language_id,
    line_runs,
    mixing,
    repeated_spans,
    sharding,
    stages,
    token_counts,
    toxicity,
    winnowing,
)
from surveylake.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
# Names that the operators also use for columns of their own.
CLASHING = "doc_id bigint, text string, source string, lang string, size int, row string, shard int, place int, words int"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(seed, count):
    """Invented words; no two seeds share a run of them."""
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghijklmnoprstuvé", k=source.randint(3, 9))) for _ in range(count))


def rows():
    """Texts made up for these tests: copies, near copies, shared passages, and texts that are null, empty or blank."""
    shared, long = prose("shared", 40), prose("long", 3000)
    near = long.split(" ")
    near[1500] = "changed"
    texts = [
        None, "", " \n\t", "...", "one", "One two THREE", prose(1, 120), prose(1, 120), " ".join(near), long,
        f"{prose(2, 60)} {shared} {prose(3, 60)}", f"{prose(4, 30)}\n{shared}\n{prose(5, 5)}", f"{shared} {shared}", "é" * 300, "a" * 500,
        *[f"{prose(n, 30)}\n  Common Line \nown {n}\n" for n in range(20, 34)],
    ]
    made = [(i, text, f"s{i % 3}" if i % 7 else None, "xx" if i % 2 else None, 1, "r", 2, 3, 4) for i, text in enumerate(texts)]
    return [*made, made[6], (None, prose(9, 50), None, None, 1, "r", 2, 3, 4)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), CLASHING).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], CLASHING)


def test_passages_match_a_search_for_every_window(spark, documents, nothing):
    items = [(1, prose("shared", 40)), (2, "one"), (3, "two three"), (4, None), (5, "?!"), (6, prose("shared", 15)), (6, prose("shared", 15))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[at : at + size]), set()).add(str(item))
    got = {(r["doc_id"], r["n_words"]): (r["n_hit"], r["items"]) for r in winnowing.find_passages(documents, benchmark).collect()}
    for doc_id, text, *_ in rows():
        found, hit, of = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if tuple(found[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    of |= windows[tuple(found[at : at + size])]
        assert got[doc_id, len(found)] == (len(hit), sorted(of)), doc_id
    assert winnowing.find_passages(nothing, benchmark).count() == 0
    assert winnowing.find_passages(documents, benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_repeated_spans_match_a_search_for_every_string(spark, documents, nothing, monkeypatch):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted({r[:2] for r in rows()}, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        expected[doc_id] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    for together in (repeated_spans.SORTED_TOGETHER, 1):
        monkeypatch.setattr(repeated_spans, "SORTED_TOGETHER", together)
        got = repeated_spans.drop_repeated_spans(documents).collect()
        assert len(got) == len(rows())
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got} == expected
    assert repeated_spans.drop_repeated_spans(nothing).count() == 0


def test_repetitive_text_needs_little_room():
    for text in ("-" * 200_000, "ab" * 100_000):
        rows = repeated_spans._contexts(repeated_spans.pd.Series([text]), repeated_spans.pd.Series([np.arange(len(text))]))
        assert sum(map(len, rows["context"][0])) < 1.1 * len(text)
        alone = repeated_spans.pd.DataFrame({
            "doc_id": 1, "text_hash": 2, "parted": False, **{c: rows[c][0] for c in ("hash", "place", "first", "context")}
        })
        found = repeated_spans._repeats(alone)
        assert (found["start"].min(), found["stop"].max()) == (len(set(text)), len(text))


def test_anchors_do_not_depend_on_how_a_text_is_parted(monkeypatch):
    for text in (prose("long", 400), "a" * 700, "ab" * 50, "short"):
        data = np.frombuffer(text.encode(), np.uint8)
        whole = repeated_spans.anchors(data)
        for strings in (1, 7, 100):
            monkeypatch.setattr(repeated_spans, "STRINGS_AT_ONCE", strings)
            assert all(map(np.array_equal, repeated_spans.anchors(data), whole))
        monkeypatch.undo()


def test_common_lines_go_from_every_document(documents, nothing):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    distinct = {r[:2] for r in rows()}
    found = Counter(k for _, text in distinct for k in {key(line) for line in (text or "").split("\n")} if k)
    got = line_runs.drop_common_lines(documents, common_from=10).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
    assert len(got) == len(rows())
    texts = dict(distinct)
    for row in got:
        lines = (texts[row["doc_id"]] or "").split("\n")
        kept = [line for line in lines if found[key(line)] < 10]
        assert (row["n_lines"], row["n_dropped"], row["kept"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(row["n_dropped"] for row in got) == 14
    assert line_runs.drop_common_lines(nothing).count() == 0


def test_shards_have_exact_sizes_and_every_row(documents, nothing):
    got = sharding.shuffle_into_shards(documents, 4, seed=3).select("row.doc_id", "row.shard", sharding.F.col("shard").alias("to"), "slot").collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows())
    slots = {}
    for row in got:
        slots.setdefault(row["to"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(nothing, 4).count() == 0


def test_counts_of_the_exchange_are_exact_and_uniform():
    drawn = [sharding.draw_counts([5, 0, 7, 3], 4, seed) for seed in range(2000)]
    assert all(list(np.sum(c, axis=0)) == [4, 4, 4, 3] and [x.sum() for x in c] == [5, 0, 7, 3] for c in drawn)
    assert abs(np.mean([c[2][0] for c in drawn]) - 7 * 4 / 15) < 0.1


def test_mix_meets_targets_and_repeats_no_document_too_often(documents, nothing):
    got = mixing.mix(documents).select("row.source", "row.doc_id", "row.text", mixing.F.col("size").alias("n"), "target", "source_size", "times").collect()
    assert len(got) == len(rows())
    taken, target, longest = Counter(), {}, Counter()
    for row in got:
        longest[row["source"]] = max(longest[row["source"]], row["n"])
        assert row["n"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")) and 0 <= row["times"] <= 2
        taken[row["source"]] += row["n"] * row["times"]
        target[row["source"]] = row["target"]
    assert all(0 <= target[s] - taken[s] + 1 <= longest[s] + 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["n"] for r in got))
    assert mixing.mix(nothing).count() == 0


def test_knapsack_reaches_the_budget_when_sizes_allow():
    sizes, counts = np.array([1, 7, 50, 900]), np.array([30, 20, 20, 5])
    for budget in range(0, int((sizes * counts).sum()), 97):
        taken = mixing.fit_counts(sizes, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all() and 0 <= budget - (sizes * taken).sum() <= 20


def test_near_duplicates_match_exact_similarities(documents, nothing):
    sets = {}
    for doc_id, text, *_ in rows():
        found = words(text)
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    got = {r["doc_id"]: r["class_id"] for r in dart_minhash.near_duplicates(documents).collect()}
    for a in sets:
        for b in sets:
            if a is not None and b is not None and a != b:
                similar = bool(sets[a] and sets[b]) and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
                assert (got[a] == got[b]) == similar, (a, b)
    assert dart_minhash.near_duplicates(nothing).count() == 0


def test_copies_that_only_their_original_links_are_one_class(spark):
    # Made-up texts: every copy has other words replaced, so it is like the original (0.85) but less like other copies (0.72).
    original = [f"w{i}" for i in range(320)]
    texts = [original]
    for copy in range(400):
        places = random.Random(copy).sample(range(5, 315, 6), 5)
        texts.append([f"c{copy}x{i}" if i in places else word for i, word in enumerate(original)])
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = dart_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == len(rows)
    # A copy that shares no band with any text it is like has no bucket to be found in.
    assert sum(r["class_id"] == 0 for r in found) >= 0.99 * len(rows)


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(60, dtype=np.uint64) * np.uint64(7919) + np.uint64(1)
    one, other = np.random.default_rng(0).uniform(0.2, 4, (2, 60))
    other[:30] = one[:30]
    found = dart_minhash.signatures(np.repeat([0, 1], 60), np.tile(elements, 2), np.concatenate([one, other]), 2, 4000)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (found[0] == found[1]).mean() == pytest.approx(expected, abs=0.04)


def test_vectors_link_as_all_cosines_say(spark):
    source = np.random.default_rng(1)
    base = source.standard_normal((40, 16))
    vectors = np.vstack([base, base[:20] + source.standard_normal((20, 16)) * 0.2, base[:5], base[:3] * 2])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    table = [(i, list(map(float, v))) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(table, "vec_id bigint, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    got = {r["vec_id"]: r for r in collision_join.link_vectors(frame).collect()}
    assert len(got) == len(table)
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    for i in range(len(vectors)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(100, 106))
    assert collision_join.link_vectors(frame.limit(0)).count() == 0


def test_vectors_link_across_blocks_as_all_cosines_say(spark, monkeypatch):
    monkeypatch.setattr(collision_join, "BLOCK_VALUES", 16 * 200)
    # Made-up vectors: random ones, near copies of some, and one group of near copies that fills more than a block.
    rng = np.random.default_rng(3)
    first = rng.standard_normal((500, 16))
    vectors = np.concatenate([first, first[:200] + 0.25 * rng.standard_normal((200, 16)), first[0] + 0.1 * rng.standard_normal((300, 16))])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = collision_join.unit_rows(vectors)
    expected = (units @ units.T >= 0.95).sum(1) - 1
    assert [r["n_links"] for r in collision_join.link_vectors(frame).orderBy("vec_id").collect()] == expected.tolist()


def test_memory_for_links_does_not_grow_with_their_number():
    # Made-up near copies of one vector: 18 million links.
    vectors = collision_join.unit_rows(1 + 0.01 * np.random.default_rng(4).standard_normal((6_000, 8)))
    vectors = vectors[np.argsort(vectors @ collision_join.lines_for(8)[:, 0])]
    tracemalloc.start()
    try:
        found = sum(len(i) for i, _ in collision_join.linked_pairs(vectors, vectors, 0.95))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 6_000 * 5_999 // 2 and most < 150e6


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 140)}}


def test_token_counts_equal_the_tokenizer_library():
    from tokenizers import Tokenizer, models

    vocabulary = token_counts.read_vocabulary()
    lowest = min(score for _, score in vocabulary)
    library = Tokenizer(models.Unigram([("<unk>", lowest), *[(f"<0x{i:02X}>", lowest) for i in range(256)], *vocabulary], unk_id=0, byte_fallback=True))
    counter = token_counts.PieceCounter(vocabulary)
    for text in [prose(1, 300), "a  b\n\n c", "\n", "  ", "日本語 text", "ñ😀x", "x" * 3000]:
        assert counter.of(text) == len(library.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids)
    assert counter.of(None) == counter.of("") == 0


def test_languages_of_held_out_texts(spark, nothing):
    sounds = {"aa": ["la", "ri", "no"], "bb": ["sch", "ung", "ein"], "cc": ["wo", "ky", "zu"]}
    source = random.Random(0)
    made = [(i, " ".join("".join(source.choices(sounds[lang], k=3)) for _ in range(20)), lang) for i in range(60) for lang in sounds]
    table = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 !", None), (902, "", "bb")], "doc_id bigint, text string, lang string")
    prototypes = language_id.fit_prototypes(table.where("doc_id < 40 OR doc_id >= 900"))
    got = table.select("doc_id", "lang", language_id.identify(table.text, prototypes).alias("f")).collect()
    assert all(r["f"]["lang"] == ("und" if r["doc_id"] >= 900 else r["lang"]) and 0 <= r["f"]["score"] <= 1 for r in got)
    assert language_id.fit_prototypes(nothing) == {}
    assert {r[0]["lang"] for r in table.select(language_id.identify(table.text, {})).collect()} == {"und"}


def test_vectors_of_a_script_of_many_letters_need_little_memory():
    import tracemalloc

    # Made-up texts of random characters from the range that Chinese uses.
    source = np.random.default_rng(0)
    texts = ["".join(map(chr, source.integers(0x4E00, 0x9FA5, 2000))) for _ in range(256)]
    vectors = language_id.TextVectors()
    tracemalloc.start()
    together = vectors.of(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1 << 30
    assert np.allclose(together[7], vectors.of([texts[7]])[0])


def test_toxicity_of_held_out_texts(spark, nothing):
    # "grolt" stands for an insult; all texts are made up.
    made = [(i, prose(i, 40) + (" grolt you" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    documents = spark.createDataFrame([*[(i, t) for i, t, _ in made], (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in made if i % 2], "doc_id bigint, toxic int")
    models = toxicity.fit(documents.where("doc_id < 400"), labels.where("doc_id < 400"))
    got = {r["doc_id"]: r["s"] for r in documents.select("doc_id", toxicity.score(documents.text, models).alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in made if i >= 400)
    assert 0 <= got[900] == got[901] < 0.5
    assert toxicity.fit(nothing, labels.limit(0))


def test_stages_keep_columns_and_clean_documents(spark, documents, tmp_path):
    spark.createDataFrame([(1, prose("shared", 40))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    one = stages.keep_one_of_each_class(spark, documents, str(tmp_path))
    assert one.columns == documents.columns and one.count() == len(rows()) - 3
    clean = stages.drop_benchmark_passages(spark, one, str(tmp_path))
    assert {r["doc_id"] for r in one.collect()} - {r["doc_id"] for r in clean.collect()} == {10, 11, 12}
    assert stages.mix_sources(spark, clean, str(tmp_path)).columns == documents.columns


def test_short_benchmark_items_drop_only_texts_they_make_up(spark, tmp_path):
    items = [(1, "Paris"), (2, prose("shared", 40))]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, "They met in Paris last summer."), (2, "Paris!"), (3, "See: " + prose("shared", 40)), (4, None)]
    clean = stages.drop_benchmark_passages(spark, spark.createDataFrame(texts, "doc_id bigint, text string"), str(tmp_path))
    assert {r["doc_id"] for r in clean.collect()} == {1, 4}
