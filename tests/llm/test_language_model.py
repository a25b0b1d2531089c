import math
import random
from collections import Counter

import pytest

from quillspark.llm.language_model import score_documents, score_texts
from tests.llm.helpers import documents, stored


def brute(texts, order):
    docs = [(t or "").split() for t in texts]
    grams = lambda d: Counter(tuple(d[i : i + n]) for n in range(1, order + 1) for i in range(len(d) - n + 1))
    total, size = sum((grams(d) for d in docs), Counter()), sum(map(len, docs))
    for d in docs:
        own, score = grams(d), 0.0
        other = lambda g: total[tuple(g)] - own[tuple(g)]
        for i in range(len(d)):
            most = min(order, i + 1)
            for n in range(most, 0, -1):
                gram = d[i - n + 1 : i + 1]
                if n == 1:
                    share = max(other(gram), 0.5) / size
                elif other(gram) > 0:
                    share = other(gram) / other(gram[:-1])
                else:
                    continue
                score += math.log(share * 0.4 ** (most - n))
                break
        yield len(d), score


@pytest.mark.parametrize("order,block", [(2, 1 << 20), (3, 500), (1, 300)])
def test_scores_match_a_plain_model(spark, order, block):
    rng = random.Random(order)
    texts = [" ".join(rng.choice("a b c d e fé gg hh".split()) for _ in range(rng.randrange(40))) for _ in range(60)]
    texts += ["only here", "", None, " \n ", "a b c", "a b c", "x", "a " * 3000]
    got = {r["doc_id"]: r for r in score_texts(documents(spark, texts), order, block).collect()}
    for i, (size, score) in enumerate(brute(texts, order)):
        assert got[i]["n_words"] == size and got[i]["log_score"] == pytest.approx(score, abs=1e-6)


def test_no_documents(spark):
    assert score_texts(documents(spark, [])).count() == 0


def test_stored_documents_are_judged_by_two_words_of_context(spark, workdir):
    texts = ["a b c", "a b c", "x b d", "x b d", "x b d"]
    got = {r["doc_id"]: r for r in score_documents(spark, stored(documents(spark, texts), workdir)).collect()}
    for i, (_, score) in enumerate(brute(texts, 3)):
        assert got[i]["log_score"] == pytest.approx(score, abs=1e-6)
