"""Toxic passages as maximum-scoring segments of token log-odds.

The log-odds of all words are learned from labelled texts with a Dirichlet prior. One linear
pass over a text finds all its maximal segments, and extreme-value statistics tell which
of them a harmless text of that length would hardly contain.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.labelled import isotonic

WORD = r"[\p{L}\p{N}_]+"
STEM = 4


def _tokens(text: Column) -> Column:
    """Distinct lower-case words of a text and, marked by ``*``, their first letters."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})")))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    return F.concat(words, F.array_distinct(stems))


@dataclass
class ToxicityModel:
    """Weights of words, negative for most of them, and the calibration of passages.

    A word outside the lexicon weighs as much as its first letters, or else ``unseen``.
    """

    lexicon: dict[str, float]
    unseen: float = -1.0
    decay: float = 1.0
    search_space: float = 1.0
    boundaries: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    probabilities: np.ndarray = field(default_factory=lambda: np.array([0.5]))

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and every maximal segment as (first word, end, score).

        Takes time in proportion to the text: each segment keeps the place of the last one
        before it that starts at a lower running total, so none is passed over twice.
        """
        words = re.findall(r"\w+", text.lower())
        get, unseen = self.lexicon.get, self.unseen
        found: list[tuple[int, int, float, float, int]] = []
        total = 0.0
        for at, word in enumerate(words):
            weight = get(word)
            if weight is None:
                weight = get(word[:STEM] + "*", unseen) if len(word) > STEM else unseen
            before = total
            total += weight
            if weight <= 0:
                continue
            start, j = at, len(found) - 1
            while True:
                while j >= 0 and found[j][2] >= before:
                    j = found[j][4]
                if j < 0 or found[j][3] >= total:
                    break
                joined = j
                start, _, before, _, j = found[joined]
                del found[joined:]
            found.append((start, at + 1, before, total, j))
        return len(words), [(a, b, high - low) for a, b, low, high, _ in found]

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed significance of the passages that chance does not explain, and those passages."""
        n, found = self.segments(text or "")
        space = math.log(max(self.search_space * n, 1e-9))
        kept = [(a, b, s) for a, b, s in found if self.decay * s - space > 0]
        return sum(self.decay * s - space for _, _, s in kept), kept


def learn_lexicon(rows: DataFrame, prior: float = 10.0, cost: float = 1.0, least_texts: int = 2) -> dict[str, float]:
    """Weights of the words of labelled rows, from ``text`` and ``label``.

    A word weighs the log-odds that a text with it has ``label`` 1, against those of any text,
    less ``cost``, which makes ordinary text lose score. Words count once per text, and texts
    that share the three smallest word hashes (copies with small changes) count once together,
    so that a passage copied a thousand times does not look like a thousand independent
    witnesses. The Dirichlet prior adds ``prior`` texts, spread over the words by their
    frequency, and one more for every word, all with the labels that texts have on average.

    The result holds every word seen in ``least_texts`` texts, so give this a bounded sample.
    """
    tokens = rows.select("label", _tokens(F.col("text")).alias("tokens"))
    sketch = F.slice(F.sort_array(F.transform("tokens", lambda t: F.xxhash64(t))), 1, 3)
    single = tokens.groupBy("label", sketch.alias("sketch")).agg(F.min_by("tokens", F.size("tokens")).alias("tokens"))
    sizes = {r.label: r["count"] for r in single.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not toxic or not clean:
        return {}
    texts = toxic + clean
    frequent = F.lit(prior) * F.col("n") / texts
    rate = lambda seen, size: (seen + frequent + size / texts) / (size + prior)
    terms = (
        single.select("label", F.explode("tokens").alias("token"))
        .groupBy("token").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where(F.col("n") >= least_texts)
        .select("token", F.log(rate(F.col("toxic"), toxic) / rate(F.col("n") - F.col("toxic"), clean)).alias("odds"))
    )
    return {r.token: r.odds - cost for r in terms.collect()}


def fit_toxicity(rows: DataFrame) -> ToxicityModel:
    """Learn lexicon, extreme-value parameters and calibration from ``text`` and ``label``.

    For harmless texts the best segment's score S follows an extreme-value law: the number
    of segments beyond S in n words is about ``search_space * n * exp(-decay * S)``.
    """
    model = ToxicityModel(learn_lexicon(rows))
    best = F.pandas_udf(
        lambda s: pd.DataFrame([(n, max((x[2] for x in found), default=0.0)) for n, found in map(model.segments, s.fillna(""))], columns=["n", "best"]),
        "n long, best double",
    )
    clean = rows.where("label = 0").select(best("text").alias("x")).select("x.*").where("n > 0")
    seen = clean.agg(F.count("*").alias("rows"), F.avg("best").alias("mean")).first()
    if seen.rows:
        model.decay = 1 / max(seen.mean, 0.5)
        tail = clean.agg(F.sum(F.col("n") * F.exp(-model.decay * F.col("best")))).first()[0]
        model.search_space = seen.rows / tail
    raw = F.pandas_udf(lambda s: s.map(lambda t: model.evidence(t)[0]).astype(float), "double")
    model.boundaries, model.probabilities = isotonic(rows.select(raw("text").alias("raw"), "label"))
    return model


def find_toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct with the ``score`` from 0 to 1 and the significant ``passages`` by word position."""

    def find(s: pd.Series) -> pd.DataFrame:
        found = [model.evidence(t) for t in s]
        score = np.interp([e for e, _ in found], model.boundaries, model.probabilities)
        return pd.DataFrame({"score": score, "passages": [[{"start": a, "end": b, "score": x} for a, b, x in p] for _, p in found]})

    return F.pandas_udf(find, "score double, passages array<struct<start:int,end:int,score:double>>")(text)
