"""Text scores against a plain version of the model that keeps all counts in dictionaries."""

import collections
import math
import random
import re

import pytest

from clickwise.llm import suffix_tree_lm as model


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


class PlainModel:
    """The same tree, built sequence by sequence; None stands for the end of a text."""

    def __init__(self, texts, context_words):
        self.counts, self.own = collections.Counter(), collections.defaultdict(dict)
        for tokens in map(tokens_of, texts):
            for length in range(1, context_words + 2):
                self.counts.update(tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1))
        self.total = sum(n for sequence, n in self.counts.items() if len(sequence) == 1)
        self.distinct = sum(len(sequence) == 1 for sequence in self.counts)
        for length in range(2, context_words + 2):
            found = collections.defaultdict(dict)
            for sequence, n in self.counts.items():
                if len(sequence) == length and n >= model.MIN_COUNT:
                    share = n / self.counts[sequence[:-1]]
                    if n * (math.log(share) - math.log(self.probability(sequence[1:-1], sequence[-1]))) >= model.MIN_GAIN:
                        found[sequence[:-1]][sequence[-1]] = (n - model.DISCOUNT) / self.counts[sequence[:-1]]
            self.own.update(found)

    def probability(self, context, token):
        if not context:
            return (self.counts[(token,)] + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        shorter = self.probability(context[1:], token)
        if context not in self.own:
            return shorter
        state = self.own[context]
        return state.get(token, 0) + (1 - sum(state.values())) * shorter

    def score(self, text, context_words):
        tokens = tokens_of(text)
        return sum(math.log10(self.probability(tuple(tokens[max(0, i - context_words) : i]), t)) for i, t in enumerate(tokens))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    phrases = ["New York is big", "new york is far", "york is old", "the big house is new", "Été is far", "the old house"]
    return [" \n".join(rng.choice(phrases) for _ in range(rng.randrange(6))) for _ in range(150)] + [None, "", " \t", "once"]


@pytest.mark.parametrize("context_words", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, texts, context_words, monkeypatch):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = PlainModel(texts, context_words)
    weights, total, distinct = model.train(documents, context_words)
    assert (total, distinct) == (plain.total, plain.distinct)
    assert any(len(context) == context_words for context in plain.own)

    asked = [*texts, "new york is unknown", "york york new new", "is", "unknown"]
    expected = [(plain.score(t, 0), plain.score(t, context_words)) for t in asked]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    # All sequences looked up in the tasks, some of them joined, and all joined.
    for looked_up in (10**9, 20, 0):
        monkeypatch.setattr(model, "LOOKED_UP", looked_up)
        found = model.score(frame, weights, total, distinct, context_words).orderBy("doc_id").collect()
        assert [r.base_score for r in found] == pytest.approx([base for base, _ in expected])
        assert [r.score for r in found] == pytest.approx([score for _, score in expected])
        assert [r.n_known for r in found] == [sum((t,) in plain.counts for t in tokens_of(text)) for text in asked]
