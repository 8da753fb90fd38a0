"""Language profiles, periodic runs and spelling variants against plain versions; all texts are made up."""

import collections
import random

import pytest

from clickwise.llm import language_profiles, periodic_runs, spelling_variants

DOCS = "doc_id long, text string, lang string, score int"
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["stra", "chen", "ür"], "zh": ["天", "地", "人"]}


def plain_runs(words):
    """Periodic runs by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def without_repetitions(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_periodic_runs_match_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "La la LA la la la", "la la " * 9, "x " * 5000]
    for _ in range(400):
        words = [rng.choice("abcd"[: rng.choice([2, 4])]) for _ in range(rng.randrange(1, 70))]
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(max(1, (len(words) - start) // 3))
        texts.append("  ".join(words[:start] + [words[start + (i - start) % period] for i in range(start, len(words))] + words[:3]))
    rows = spark.createDataFrame([(i // 2, t, None, i) for i, t in enumerate(texts)], DOCS)
    got = sorted((r.doc_id, r.text, [(x.start, x.period, x.length) for x in r.runs]) for r in periodic_runs.collapse_periodic_runs(rows).collect())
    expected = []
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words)
        expected.append((i // 2, without_repetitions(words, runs), runs))
    assert got == sorted(expected)
    assert periodic_runs.collapse_periodic_runs(rows.limit(0)).collect() == []


def test_longest_run_breaks_ties_by_place(spark):
    runs = [{"start": s, "length": n, "period": p} for s, n, p in ((9, 8, 1), (2, 8, 2), (2, 8, 1), (0, 6, 1))]
    rows = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start: long, length: long, period: long>>")
    best, none = rows.select(periodic_runs.longest_run().alias("best")).collect()
    assert tuple(best.best) == (2, 8, 1) and none.best is None


def near(one, other):
    if one == other or abs(len(one) - len(other)) > 1:
        return False
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    longer, shorter = (one, other) if len(one) > len(other) else (other, one)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("aabé") for _ in range(rng.randrange(2, 6))) for _ in range(160)})
    counts = {w: rng.choice([1, 2, 3, 25, 400]) for w in words}
    stream = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(stream)
    texts = [None, "", "12 - 3"] + ["; ".join(stream[i : i + 97]).replace("a", rng.choice("aA")) for i in range(0, len(stream), 97)]
    rows = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    counts = {w: n for w, n in counts.items() if n >= 2}
    forms, expected = {}, []
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        if others and -others[0][0] >= 10 * n:
            forms[word] = others[0][1]
        expected.append((word, forms.get(word), n, len(others), counts.get(forms.get(word))))
    got = spelling_variants.group_spelling_variants(rows, min_letters=2).collect()
    assert sorted((r.word, r.form, r.n, r.n_near, r.form_n) for r in got) == sorted(expected) and len(forms) > 20
    for row in got:
        root = row.word
        while root in forms:
            root = forms[root]
        assert row.root == root
    assert spelling_variants.group_spelling_variants(rows.limit(0)).collect() == []


@pytest.fixture(scope="module")
def texts_by_language(spark):
    rng = random.Random(4)
    rows = []
    for i in range(240):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(rng.choice([1, 5, 300]))]
        rows.append((i, " ".join(words).title(), lang, i))
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_languages_of_held_out_texts(spark, texts_by_language):
    languages = language_profiles.learn_languages(texts_by_language.filter("doc_id % 4 != 0"))
    assert sorted(r.lang for r in languages.collect()) == sorted(SYLLABLES)
    odd = spark.createDataFrame([(900, None, "aa", 1), (901, "", "aa", 2), (902, " 12 -\n", None, 3), (903, "Ж", None, 4)], DOCS)
    found = language_profiles.predict_languages(texts_by_language.filter("doc_id % 4 = 0").union(odd), languages)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = {r.doc_id: r for r in found.collect()}
    assert {rows[i].lang_pred for i in (900, 901, 902)} == {"und"} and rows[901].score == 0
    assert rows[903].lang_pred in SYLLABLES
    counts = collections.Counter(r.lang_pred == r.lang for i, r in rows.items() if i < 900)
    assert counts[True] == sum(counts.values()) and all(0 <= r.score <= 1 for r in rows.values())


def test_no_language_learned(texts_by_language):
    none = language_profiles.learn_languages(texts_by_language.withColumn("lang", texts_by_language.lang.substr(9, 0)).filter("false"))
    assert {r.lang_pred for r in language_profiles.predict_languages(texts_by_language, none).collect()} == {"und"}
