"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the
product of its letters' vectors, the second and third shifted by one and
two places, so that order counts. A text's vector is the sum over its
trigrams, a language's prototype the sum over the texts labelled with it.
A text gets the language whose prototype has the largest cosine with it.

The direction that all prototypes share tells no language from another
and is taken out of prototypes and texts alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SYMBOLS = 64
#: Cells of the table of documents by trigrams that a task fills at a time.
_CELLS = 2_000_000
#: Characters that a task reads at a time.
_SLICE_CHARS = 1_000_000
#: Texts whose vectors a task holds at a time.
_SLICE_ROWS = 1000
UNKNOWN = "und"


@lru_cache(1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 outside words, 1 to 26 for a to z, the rest shared by other letters."""
    table = np.array([27 + c % (SYMBOLS - 27) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint8)
    table[97:123] = np.arange(1, 27)
    return table


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def _bind(codes: np.ndarray) -> np.ndarray:
    letters = _letters()
    return (letters[codes >> 12] * np.roll(letters, 1, 1)[codes >> 6 & 63]
            * np.roll(letters, 2, 1)[codes & 63]).astype(np.float32)


def text_vectors(texts: list[str]) -> np.ndarray:
    """One bundled vector for each text; a text without letters has only zeros."""
    groups = np.cumsum([len(t) for t in texts]) // _SLICE_CHARS
    cuts = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(texts))
    parts = [_vectors(texts[a:b]) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate(parts) if parts else np.zeros((0, DIMENSIONS), np.float32)


def _vectors(texts: list[str]) -> np.ndarray:
    texts = [t.lower() for t in texts]
    sizes = np.array([len(t) for t in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols()[points].astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), sizes)
    used = symbols > 0
    used[1:] |= used[:-1].copy()  # one gap after a word stands for all that lies between words
    symbols, owner = symbols[used], owner[used]
    if len(symbols) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    codes = (symbols[:-2] << 12) + (symbols[1:-1] << 6) + symbols[2:]
    whole = owner[:-2] == owner[2:]
    codes, owner = codes[whole], owner[:-2][whole]
    known = np.flatnonzero(np.bincount(codes, minlength=SYMBOLS ** 3))
    column = np.zeros(SYMBOLS ** 3, np.int32)
    column[known] = np.arange(len(known))
    bound, out = _bind(known), np.zeros((len(texts), DIMENSIONS), np.float32)
    step = max(1, _CELLS // max(1, len(known)))
    cells = owner * len(known) + column[codes]
    cuts = np.searchsorted(owner, np.arange(0, len(texts) + step, step))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        rows = min(step, len(texts) - k * step)
        counts = np.bincount(cells[a:b] - k * step * len(known), minlength=rows * len(known))
        out[k * step:k * step + rows] = counts.reshape(rows, -1).astype(np.float32) @ bound
    return out


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language of a task's rows, the sum of its texts' vectors scaled to equal length."""
    sums: dict[str, np.ndarray] = {}
    for batch in (b.slice(at, _SLICE_ROWS) for b in batches for at in range(0, b.num_rows, _SLICE_ROWS)):
        langs = np.array(batch["lang"].to_pylist(), object)
        vectors = text_vectors(batch["text"].to_pylist())
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        for lang in set(langs):
            # Whole numbers add up to the same total in any order.
            total = np.rint(vectors[langs == lang] * 2**20).astype(np.int64).sum(axis=0)
            sums[lang] = sums.get(lang, 0) + total
    if sums:
        yield pa.record_batch([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])],
                              names=["lang", "bundle"])


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for each language from all rows of ``text`` and ``lang`` without nulls.

    The driver receives one vector for each distinct language.
    """
    rows = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInArrow(_bundles, "lang string, bundle array<long>")
            .select("lang", F.posexplode("bundle").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("bundle"))
            .orderBy("lang").collect())
    return {r["lang"]: np.array([x["value"] for x in r["bundle"]], np.float64) for r in rows}


def identify_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text.

    ``score`` is the cosine with the chosen prototype, not below 0. A text
    that is null or has no letter gets ``und`` and 0, as does every text
    if there are no prototypes. Of equal cosines the first language in
    code point order wins.
    """
    langs = sorted(prototypes)
    table = np.array([prototypes[x] / max(np.linalg.norm(prototypes[x]), 1e-9) for x in langs])
    shared = table.mean(axis=0) if len(langs) > 1 else np.zeros(DIMENSIONS)
    own = table - shared if len(langs) else table
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9) if len(langs) else 1

    def found(texts: pd.Series) -> pd.DataFrame:
        vectors = text_vectors([t or "" for t in texts])
        size = np.linalg.norm(vectors, axis=1)
        if not langs:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        vectors /= np.maximum(size, 1e-9)[:, None]
        vectors -= shared.astype(np.float32)
        cosine = vectors @ own.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
        best = cosine.argmax(axis=1)
        has_letter = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
        return pd.DataFrame({"lang_pred": np.where(has_letter, np.array(langs, object)[best], UNKNOWN),
                             "score": np.where(has_letter, score, 0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([found(texts[at:at + _SLICE_ROWS]) for at in range(0, max(1, len(texts)), _SLICE_ROWS)],
                         ignore_index=True)

    return identify(text)
