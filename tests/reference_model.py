"""A plain-Python stand-in model written straight from its definition, as a brute-force check."""

import hashlib
import math
import re


def ids(text, max_length=512):
    toks = re.findall("[^ \t\n\r]+", text)[: max_length - 2]
    body = [2 if t == "[SEP]" else 3 + int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 1021 for t in toks]
    return [1] + body + [2]


def probs(text, fold=0):
    """(Ineffective, Adequate, Effective) of the stand-in model on one input string."""
    seq = ids(text)
    pooled = [sum((((i * (2 * j + 3) + j + 5 * fold) % 17) - 8) / 8 for i in seq) / len(seq) for j in range(4)]
    logits = [(c - fold) / 8 + sum(((((7 * c + 3 * j + 5 * fold) % 11) - 5) / 2) * pooled[j] for j in range(4))
              for c in range(3)]
    top = max(logits)
    exps = [math.exp(z - top) for z in logits]
    p = [e / sum(exps) for e in exps]
    return p[2], p[0], p[1]
