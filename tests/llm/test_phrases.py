"""Licence wordings, collocations and periodic stretches against brute-force versions."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from surveylake.llm import collocations, jobs, license_scan, license_templates, periodic_runs, word_hashes

LOWER = {i: i + 32 for i in range(65, 91)}
CLASHING = "doc_id bigint, text string, lang string, document int, key int, place int, hash int, print int"


def table(spark, rows):
    """Rows of id, text and language, with more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, 2, 3, 4, 5) for row in rows], CLASHING).repartition(3)


def made_texts(count, vocabulary, length, seed=0):
    source = random.Random(seed)
    return [" ".join(source.choices(vocabulary, k=source.randint(0, length))) for _ in range(count)]


@pytest.fixture(params=[1 << 20, 3])
def numbers_at_once(request, monkeypatch):
    monkeypatch.setattr(word_hashes, "NUMBERS_AT_ONCE", request.param)


def test_equal_ranges_have_equal_hashes(numbers_at_once):
    texts = [b"one Two  three", None, b"", b"two three two", "é".encode() * 50]
    found = word_hashes.find_words(texts, word_hashes.LETTERS_AND_DIGITS)
    words = [found.data[a:b].tobytes() for a, b in zip(found.start, found.end)]
    assert words == [b"one", b"two", b"three", b"two", b"three", b"two", "é".encode() * 50]
    assert found.text.tolist() == [0, 0, 0, 3, 3, 3, 4]
    assert all((found.hash[i] == found.hash[j]) == (words[i] == words[j]) for i in range(7) for j in range(7))
    first, pairs = word_hashes.run_hashes(found, 2)
    assert first.tolist() == [0, 1, 3, 4] and (pairs[1] == pairs[2]) and len(set(pairs.tolist())) == 3


def phrase_places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def test_license_names_match_a_search_of_every_place(spark):
    texts = [None, "", "MIT", "the MIT\nLicense, mit-license", "General  PUBLIC license apache license", "é mit license " * 3000, "mit_license", "ámit license"]
    texts += made_texts(60, ["mit", "License", "apache", "general", "public", "x"], 40)
    rows = [(i, text, None) for i, text in enumerate([*texts, texts[3]])] + [(3, texts[3], None), (None, texts[4], None)]
    got = license_scan.find_wordings(table(spark, rows), license_templates.PHRASES, []).collect()
    assert len(got) == len(rows)
    texts = {i: text for i, text, _ in rows}
    for row in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").translate(LOWER))
        expected = sorted((at, label) for label, phrase in license_templates.PHRASES for at in phrase_places(words, phrase.split()))
        assert row["n_words"] == len(words) and sorted((s["start"], s["label"]) for s in row["spans"]) == expected
    assert license_scan.find_wordings(table(spark, rows).limit(0), license_templates.PHRASES, []).count() == 0
    assert {len(r["spans"]) for r in license_scan.find_wordings(table(spark, rows), [], [("none", "?!")]).collect()} == {0}


def test_changed_license_texts_are_found_and_parts_are_not(spark):
    mit = next(text for label, text in license_templates.TEMPLATES if label == "mit" and len(text) > 200)
    words = mit.split()
    changed = [w for i, w in enumerate(words) if i not in (20, 50)]
    changed[30:30] = ["really", "and", "truly"]
    filler = "words that stand before and after"
    texts = {
        1: f"{filler} {mit} {filler}", 2: f"{filler} {' '.join(changed)} {filler}", 3: " ".join(words[:20]), 4: f"{mit}\n{mit}",
        5: "Licensed under CC BY-NC 4.0.", 6: "This work is licensed under the GNU General Public License, version 3.", 7: " ".join(reversed(words)),
    }
    got = {r["doc_id"]: r for r in license_scan.find_wordings(table(spark, [(i, t, None) for i, t in texts.items()]), [], license_templates.TEMPLATES).collect()}
    assert {i: [s["label"] for s in r["spans"]] for i, r in got.items()} == {
        1: ["mit"], 2: ["mit"], 3: [], 4: ["mit", "mit"], 5: ["cc-by-nc"], 6: ["gpl"], 7: []
    }
    assert got[1]["spans"][0]["start"] == 6 and got[1]["spans"][0]["share"] == 1 > got[2]["spans"][0]["share"] > 0.9


def collocations_by_hand(rows, frequent, first):
    counts, words, expected = Counter(), Counter(), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts.update((lang or "und", tuple(found[i : i + n])) for n in range(1, 6) for i in range(len(found) - n + 1))
    for lang, n in words.items():
        ranked = []
        for (of, phrase), a in counts.items():
            if of != lang or len(phrase) < 2 or a < frequent:
                continue
            longer = [f for (l, p), f in counts.items() if l == lang and len(p) > len(phrase) and f >= a and phrase_places(p, phrase)]
            if not longer:
                cuts = [(1000 * a * n // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:first], 1):
            expected.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(expected)


def test_collocations_match_counts_of_all_phrases(spark):
    vocabulary = ["a", "B", "new york", "is a City", "ça", "x.", "y\n", "\x00", "a a a"]
    rows = [(i, text, ["en", "fr", None][i % 3]) for i, text in enumerate(made_texts(120, vocabulary, 30))]
    rows += [(200, None, "en"), (201, "", "xx"), (202, "a b", None), (202, "a b", None), (None, "b a b a", "en"), (203, "a " * 5000, "en")]
    for frequent, first in ((4, 1000), (10, 5)):
        got = collocations.find_collocations(table(spark, rows), frequent_from=frequent, first=first).collect()
        assert sorted(map(tuple, got)) == collocations_by_hand(rows, frequent, first)
    assert collocations.find_collocations(table(spark, rows).limit(0)).count() == 0


def test_memory_for_counting_runs_does_not_grow_with_the_batch():
    texts = [text.encode() for text in made_texts(500, [f"w{i}" for i in range(5000)], 1500)]

    def peak(copies):
        rows = {"text": pa.array(texts * copies, pa.binary()), "lang": ["en"] * 500 * copies, "document": range(500 * copies)}
        batch = pa.RecordBatch.from_pydict(rows)
        tracemalloc.start()
        times = sum(pc.sum(runs["times"]).as_py() for runs in collocations._count_runs(2, None)(iter([batch])))
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert times == copies * sum(max(len(text.split()) - 1, 0) for text in texts)
        return used

    peak(1)
    assert peak(8) < 1.3 * peak(1)


def runs_by_hand(words, least, periods):
    found = set()
    for period in range(1, len(words) // periods + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - at + period >= max(least, periods * period) and stop > at:
                run = words[at : stop + period]
                if not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.add((at, stop - at + period, period))
            at = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_short_words_are_the_maximal_ones():
    source = np.random.default_rng(0)
    for size in [0, 1, 2, 3, *source.integers(4, 70, 150)]:
        words = source.integers(0, source.integers(1, 4), size)
        assert list(map(tuple, periodic_runs.find_runs(words))) == runs_by_hand(words.tolist(), 2, 2)


def test_texts_keep_one_period_of_each_run(spark):
    source = random.Random(1)
    texts = [None, "", " \n", "a " * 24, "a " * 23, "w " * 4000, "a b c d e f g h " * 3, "a b c d e f g h " * 3 + "a b", "Ab ab " * 13]
    for _ in range(60):
        parts = [" ".join(source.choices("abcdefghij", k=source.randint(0, 30)))]
        parts += [(" ".join(source.choices("abc", k=source.randint(1, 12))) + source.choice([" ", "\n"])) * source.randint(1, 9) for _ in range(3)]
        texts.append("\t".join(parts))
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(None, texts[3], None), (3, texts[3], None)]
    got = periodic_runs.collapse_runs(table(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = {i: text for i, text, _ in rows}
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = runs_by_hand(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row["n_words"], list(map(tuple, row["runs"]))) == (len(words), runs)
        assert row["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    summary = {r["doc_id"]: r for r in jobs.repeated_words(table(spark, rows)).collect()}
    assert tuple(summary[3])[1:6] == (1, 0, 24, 1, 24000) and summary[0]["start"] is None and summary[0]["n_runs"] == 0
    assert periodic_runs.collapse_runs(table(spark, rows).limit(0)).count() == 0
