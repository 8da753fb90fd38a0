"""The document operators against plain versions, on small made-up rows with odd ones among them."""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest

from clickwise.llm import (
    contamination,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeated_bytes,
    suffix_tree_lm,
    token_counts,
)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ru", "é") for b in ("ra", "te", "no", "su", "x7", "li")]
DOCS = "doc_id long, text string, leaks string, item_id int"


def prose(rng, count):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, passage = prose(rng, 150), prose(rng, 90)
    texts = [None, "", " \n ", "one", "One", base, base, base.replace(" ", "  "), passage]
    for _ in range(12):
        words = base.split()
        for _ in range(rng.randrange(1, 12)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 30)}\n{passage}\n{prose(rng, 30)}" for _ in range(5)]
    texts += [prose(rng, 9000), "la " * 3000]
    return [(i * 3, t, "kept", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicate_groups(documents, 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets
    }


def test_repeated_bytes_match_all_windows(documents, rows):
    data = {i: (text or "").encode() for i, text, *_ in rows}
    seen = collections.Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    for row in repeated_bytes.remove_repeated_bytes(documents).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 399):
            if seen[own[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert row.kept == bytes(np.frombuffer(own, np.uint8)[~gone])
        assert (row.n_bytes, row.n_removed) == (len(own), gone.sum())
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_one_occurrence_of_each_line_stays(spark):
    rng = random.Random(2)
    line = prose(rng, 60).replace("é", "e")
    near = line.replace(line.split()[30], "other")
    rows = [(1, f"Own first line, as it is.\n{line}"), (2, f"{line.upper()}\nshort\nshort"), (3, near), (4, None), (5, "")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in found}
    assert texts == {1: rows[0][1], 2: "short", 3: "", 4: None, 5: ""}


def test_short_lines_are_kept_once(spark):
    rows = [(1, "All rights reserved.\n\n--"), (2, "Title\nall rights reserved\n\n--"), (3, "TITLE"), (4, "All rights given")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "Title\n\n--", 3: "", 4: "All rights given"}


def test_lines_at_the_least_similarity_are_found(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(WORDS) for _ in range(3))
    lengths, lines = [5, 10, 20, 40], []
    for i in range(1200):
        line = [word() for _ in range(lengths[i % 4])]
        other = list(line)
        for at in rng.sample(range(len(line)), len(line) // 5):
            other[at] = word()
        lines += [" ".join(line), " ".join(other)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    removed = {r.doc_id: r.n_removed for r in found}
    assert not any(removed[i] for i in range(0, 2400, 2))
    for k in range(4):
        assert sum(removed[i] for i in range(2 * k + 1, 2400, 8)) >= 0.9 * 300


def test_reordered_passages_are_leaks(spark):
    item = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j10 k11 l12"
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    texts = ["x G7 h8 i9 j10 k11 l12 y a1 b2 c3 d4 e5 f6 z", "a1 b2 c3 d4 e5 f6 alone", "too short", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = {r.doc_id: [tuple(x) for x in r.leaks] for r in contamination.mark_leaks(documents, benchmark).collect()}
    assert marked == {0: [(7, 1.0, 2)], 1: [], 2: [], 3: [], 4: []}
    assert contamination.drop_contaminated(documents, benchmark).count() == 4


def test_packing_gives_back_every_token(documents, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n <|end| y", "<|endoftext|> <|ENDOFTEXT|>"]
    rows = rows + [(10_000 + i, t, None, i) for i, t in enumerate(special)]
    documents = documents.union(documents.sparkSession.createDataFrame(rows[-len(special) :], DOCS))
    placed = packing.pack_documents(documents, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in placed:
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_documents_stay_whole_while_a_sequence_has_room():
    # 40 sequences with two pieces of 750 tokens cost less than the one with 1,400, which alone has room for 600.
    placed = packing.pack([600, 1400, *[750] * 80, *[10] * 2196, 8])
    assert [p.length for p in placed if p.document == 0] == [600]


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer, models

    vocabulary = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -5.0, "ba": -4.0, "aba": -6.0}
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], 0, False))
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choice("abbaé漢") for _ in range(rng.randrange(1, 9))) for _ in range(6)) for _ in range(60)]
    texts += ["", None]
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    want = {i: sum(len(tokenizer.encode("▁" + w).ids) for w in (t or "").split()) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in found.collect()} == want


def test_white_space_and_unknown_characters_are_tokens(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", "\n", " ", "a\n\n  b", "\na", " a", "a   b ", "a\tb\n", "a" + " " * 40 + "b", "🦄🦄🦄", "a 🦄\r\nb", None, "a\n    b"]
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *token_counts.load_vocabulary(path))
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_rare_sequences_count_in_a_large_corpus(spark):
    filler = spark.range(50).selectExpr("id AS doc_id", "repeat('la ', 600000) AS text")
    phrases = spark.range(12).selectExpr("id + 50 AS doc_id", "'new york' AS text")
    weights, total, distinct = suffix_tree_lm.train(filler.union(phrases))
    asked = spark.createDataFrame([(1, "new york")], "doc_id long, text string")
    found = suffix_tree_lm.score(asked, weights, total, distinct).first()
    assert total > 30_000_000 and found.score > found.base_score + 3


def test_text_scores_add_up(spark):
    texts = ["new york is big", "new york is far", "the new house", None] * 12
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights, total, distinct = suffix_tree_lm.train(documents)
    tokens = collections.Counter(t for text in texts for t in [*(text or "").split(), "."])
    assert (total, distinct) == (sum(tokens.values()), len(tokens))
    asked = spark.createDataFrame([(1, "new york"), (2, "york new"), (3, "nowhere"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in suffix_tree_lm.score(asked, weights, total, distinct).collect()}
    log = lambda token: math.log10((tokens[token] + 0.5) / (total + 0.5 * (distinct + 1)))
    assert found[1].base_score == pytest.approx(log("new") + log("york") + log("."))
    assert found[3].base_score == pytest.approx(log("nowhere") + log(".")) and found[3].n_known == 1
    assert found[4].n_tokens == 1
    assert found[1].score - found[1].base_score > found[2].score - found[2].base_score


def test_quality_ranks_unseen_documents(spark):
    rng = random.Random(3)
    good = [prose(rng, 80) for _ in range(60)]
    bad = [" ".join([rng.choice(WORDS)] * 80) for _ in range(60)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(good + bad)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id long, quality int")
    model = quality.fit_quality_model(documents, labels)
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(documents, model).collect()}
    assert all((scores[i] >= 0.3) == bool(q) for i, _, q in rows if i % 3 == 0)
    assert 0 <= scores[999] <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.keep_good_documents(none, labels).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert contamination.drop_contaminated(none, items).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert suffix_tree_lm.score(none, *suffix_tree_lm.train(none)).count() == 0
