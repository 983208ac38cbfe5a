"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its
texts. A new text is cut greedily into phrases, each the longest match that the
automaton knows; a text in the sample's language needs few. The language with
the fewest phrases per character wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.samples import key_remainder, labelled_sample
from riskframe.llm.textcodes import pieces

PARTS, HELD_OUT = 4, 2
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Symbols: 0 leaves a state as it is, 1 is any run of non-letters, 2 a letter that no sample holds.
_STAY, _GAP, _STRANGE = 0, 1, 2
_LANE = 256


def suffix_automaton(symbols: Sequence[int], alphabet: int) -> np.ndarray:
    """Transitions (state, symbol) of the smallest automaton over all substrings.

    Row 1 is the root. An entry is the next state's row times the row length,
    so that a step is one addition and one look-up; 0 means no such substring.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    table = np.zeros((len(moves) + 1, alphabet), np.int32)
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state + 1, c] = (to + 1) * alphabet
    table[:, _STAY] = np.arange(len(moves) + 1) * alphabet
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the symbol of each code point, and one automaton per language."""

    languages: list[str]
    symbol_of: np.ndarray
    automata: list[np.ndarray]

    def phrases(self, texts: Sequence[str | None]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        found = np.zeros((len(texts), len(self.languages)))
        for codes, starts, owners in pieces([t.lower() if t else t for t in texts], 2_000_000):
            symbols = self.symbol_of[np.minimum(codes, len(self.symbol_of) - 1)]
            keep = (symbols != _GAP) | np.r_[True, symbols[:-1] != _GAP]
            keep[starts] = True
            starts = (np.cumsum(keep) - 1)[starts]
            symbols = symbols[keep]
            sizes = np.diff(np.r_[starts, len(symbols)])
            counts = -(-sizes // _LANE)
            at = np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]] * _LANE, counts) + np.arange(counts.sum()) * _LANE
            places = at + np.arange(_LANE)[:, None]
            inside = places < np.repeat(starts + sizes, counts)
            lanes = np.where(inside, symbols[np.minimum(places, len(symbols) - 1)], _STAY)
            for k, table in enumerate(self.automata):
                flat, first = table.ravel(), np.maximum(table[1], table.shape[1])
                state, count = np.full(len(at), table.shape[1], np.int32), np.ones(len(at), np.int32)
                for column in lanes:
                    new = flat.take(state + column)
                    ended = new == 0
                    count += ended
                    state = np.where(ended, first.take(column), new)
                np.add.at(found[:, k], np.repeat(owners, counts), count)
        return found

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the runner-up's share of both their phrases, 0 if undecided."""
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        needed = self.phrases(texts)
        best = needed.argmin(axis=1)
        if len(self.languages) > 1:
            two = np.partition(needed, 1, axis=1)[:, :2]
            score = two[:, 1] / np.maximum(two.sum(axis=1), 1)
        else:
            score = np.ones(len(texts))
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def fit_language_model(sample: Sequence[tuple[str, str]], chars: int) -> LanguageModel:
    """Automata over ``chars`` characters of text per language, taken evenly from its texts."""
    by_language: dict[str, list[str]] = {}
    for language, text in sample:
        clean = _NOT_LETTERS.sub(" ", text.lower()).strip()
        if clean:
            by_language.setdefault(language, []).append(clean)
    languages = sorted(by_language)
    joined = []
    for language in languages:
        texts, left, parts = sorted(by_language[language], key=len), chars, []
        for k, text in enumerate(texts):
            parts.append(text[: left // (len(texts) - k)])
            left -= len(parts[-1])
        joined.append(" ".join(parts))
    letters = [c for c, _ in Counter("".join(joined).replace(" ", "")).most_common(60) if ord(c) < 0xFFFF]
    symbol_of = np.full(0x10000, _STRANGE, np.int32)
    symbol_of[[c for c in range(0x10000) if not chr(c).isalpha()]] = _GAP
    symbol_of[[ord(c) for c in letters]] = np.arange(3, 3 + len(letters))
    automata = [suffix_automaton([int(symbol_of[min(ord(c), 0xFFFF)]) for c in t], 3 + len(letters)) for t in joined]
    for table in automata:
        table[:, _STRANGE] = 0
    return LanguageModel(languages, symbol_of, automata)


def train_language_model(documents: DataFrame, per_language: int = 100, chars: int = 10_000) -> LanguageModel:
    """Learn every non-null ``lang`` of the documents that are not held out.

    At most ``per_language`` texts a language are read and ``chars`` characters
    of them kept; that bounds the automata whatever the size of the corpus.
    """
    known = documents.where(key_remainder(F.col("doc_id"), PARTS) != HELD_OUT)
    sample = labelled_sample(documents, known.select("doc_id", F.col("lang").alias("label")), per_language, cut_long=True)
    return fit_language_model(sample, chars)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    Whole texts are parsed. A null text or one without letters is ``und`` with
    score 0; equal texts get equal answers; ties go to the first language by
    name; other columns are ignored.
    """

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        languages, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": languages, "score": scores})

    return (
        documents.select("doc_id", guess("text").alias("guess"))
        .select(
            "doc_id",
            F.coalesce(key_remainder(F.col("doc_id"), PARTS) == HELD_OUT, F.lit(False)).alias("held_out"),
            F.col("guess.lang").alias("lang_pred"),
            F.col("guess.score").alias("score"),
        )
    )
