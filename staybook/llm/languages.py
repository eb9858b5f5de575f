"""Language identification as inference over a mixture of languages.

A model holds, for each language, the likelihood of hashed three-character
grams. The words of a text are taken as drawn from a mixture of languages.
Expectation-maximisation estimates the mixture's proportions, and among the
sets of most frequent languages the one with the highest penalised likelihood
is kept. A text of one language comes out as that language alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from staybook.llm.arrow import text_rows
from staybook.llm.tables import read

SLOTS = 1 << 16
UNDETERMINED = "und"


@dataclass
class Model:
    languages: list[str]
    likelihood: np.ndarray  # log-likelihood by gram slot and language


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(texts: list, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram slots of the lowered texts, where each word's grams start, and the
    text each word is in. A word is a run of letters; its grams reach over both
    of its ends."""
    joined = "\0\0".join((t or "").lower() for t in texts) + "\0\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters[codes]
    c = np.where(letter, codes, 0).astype(np.uint32)
    before = np.concatenate([np.zeros(2, np.uint32), c])
    mixed = (before[:-2] * np.uint32(0x9E3779B1) ^ before[1:-1] * np.uint32(0x85EBCA6B)) + c * np.uint32(0xC2B2AE35)
    slots = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    follows = np.concatenate([[False], letter[:-1]])
    used = letter | follows
    starts = (letter & ~follows)[used]
    marks = np.cumsum(codes == 0)  # two for each text that has ended
    return slots[used], np.flatnonzero(starts), (marks[used][starts] // 2 if len(texts) else marks[:0])


def _clean(texts: list) -> list:
    return [t.replace("\0", " ") if t and "\0" in t else t for t in texts]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = 1000) -> Model:
    """Learn from at most `per_language` texts of each language, chosen by a
    hash of `key`. Texts or languages that are null teach nothing. What reaches
    the driver is a count for each slot and language."""
    known = labelled.where(F.col(lang).isNotNull())
    chosen = known.groupBy(F.col(lang).alias("_lang"), F.pmod(F.xxhash64(key), F.lit(per_language))).agg(
        F.min(key).alias("_key")).select("_key").distinct()
    sample = known.join(chosen, F.col(key) == F.col("_key"), "left_semi").select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches):
        letters = _letters()
        for batch in batches:
            langs = np.asarray(batch.column(0).to_pylist(), object)
            for first, end, texts in text_rows(batch, "text"):
                slots, starts, owner = grams(_clean(texts), letters)
                if not len(starts):
                    continue
                of = langs[first:end][owner]
                sizes = np.diff(np.append(starts, len(slots)))
                for name in set(of):
                    n = np.bincount(slots[np.repeat(of == name, sizes)], minlength=SLOTS)
                    at = np.flatnonzero(n)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([name] * len(at), pa.string()), "slot": pa.array(at, pa.int32()),
                        "n": pa.array(n[at], pa.int64())})

    counts = sample.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toArrow()
    names = np.asarray(counts["lang"].to_pylist(), object)
    languages = sorted(set(names))
    table = np.full((SLOTS, len(languages)), 0.5)
    for i, name in enumerate(languages):
        own = names == name
        table[np.asarray(counts["slot"])[own], i] += np.asarray(counts["n"])[own]
    return Model(languages, np.log(table / table.sum(0)).astype(np.float32) if languages else table)


def mixtures(words: np.ndarray, firsts: np.ndarray, rounds: int = 10, penalty: float = 3.0):
    """Language proportions of each text, and how much likelier its main
    language is than the others together. `words` has the log-likelihood of
    each word in each language; `firsts` says where each text's words start."""
    sizes = np.diff(np.append(firsts, len(words)))
    owner = np.repeat(np.arange(len(firsts)), sizes)
    top = words.max(1)
    relative = np.exp(words - top[:, None])
    alone = np.add.reduceat(words.astype(np.float64), firsts)
    base = np.add.reduceat(top.astype(np.float64), firsts)

    def maximise(pick: np.ndarray, allowed: np.ndarray):
        """Fit proportions over the allowed languages for the picked texts."""
        inside = np.isin(owner, np.flatnonzero(pick)) if not pick.all() else slice(None)
        p, n = relative[inside], sizes[pick]
        first = np.concatenate([[0], np.cumsum(n)[:-1]])
        own = np.repeat(np.arange(len(n)), n)
        share = allowed[pick] / allowed[pick].sum(1, keepdims=True)
        for _ in range(rounds):
            joint = p * share[own].astype(np.float32)
            total = np.maximum(joint.sum(1), 1e-30)
            share = np.add.reduceat(joint / total[:, None], first) / n[:, None]
        total = np.maximum((p * share[own]).sum(1), 1e-30)
        return share, np.add.reduceat(np.log(total), first) + base[pick]

    count = words.shape[1]
    main = alone.argmax(1)
    best = np.eye(count)[main]
    value = alone[np.arange(len(firsts)), main]
    if count > 1:
        everything = np.ones(len(firsts), bool)
        full, likelihood = maximise(everything, np.ones((len(firsts), count)))
        cost = penalty * np.log(sizes + 1.0)
        single = value.copy()
        order = np.argsort(-full, axis=1)
        for size in range(2, count + 1):
            # no set of languages is likelier than all of them together
            pick = likelihood - (size - 1) * cost > np.maximum(single, value)
            if not pick.any():
                break
            allowed = np.zeros_like(full)
            np.put_along_axis(allowed, order[:, :size], 1.0, 1)
            share, fitted = maximise(pick, allowed)
            fitted = fitted - (size - 1) * cost[pick]
            better = fitted > value[pick]
            rows = np.flatnonzero(pick)[better]
            best[rows], value[rows] = share[better], fitted[better]
    lead = best.argmax(1)
    rest = np.exp(np.minimum(alone - alone[np.arange(len(lead)), lead][:, None], 50)).sum(1)
    return best, lead, np.where(best.max(1) < 1, 1.0, 1.0 / np.maximum(rest, 1.0))


def identify(texts: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """`texts` with `lang_pred`, `score` (the share of the main language, times
    its posterior if it stands alone) and `lang_shares`, the proportion of each
    language found. A text that is null or has no letter is `und` with score 0."""
    schema = StructType([*texts.schema.fields, *StructType().add("lang_pred", "string").add("score", "double")
                         .add("lang_shares", MapType(StringType(), DoubleType())).fields])

    def run(batches):
        letters = _letters()
        for batch in batches:
            for first, end, rows in text_rows(batch, text):
                part = batch.slice(first, end - first)
                names, scores, shares = [UNDETERMINED] * len(rows), [0.0] * len(rows), [[] for _ in rows]
                slots, starts, owner = grams(_clean(rows), letters)
                if len(starts) and model.languages:
                    words = np.add.reduceat(model.likelihood[slots], starts)
                    found, firsts = np.unique(owner, return_index=True)
                    best, lead, posterior = mixtures(words, firsts)
                    for row, share, top, sure in zip(found.tolist(), best, lead.tolist(), posterior.tolist()):
                        names[row] = model.languages[top]
                        scores[row] = min(1.0, float(share[top]) * sure)
                        shares[row] = [(model.languages[i], float(share[i])) for i in np.flatnonzero(share)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                    names=[*batch.schema.names, "lang_pred", "score", "lang_shares"])

    return texts.mapInArrow(run, schema)


def held_out(key: str, parts: int, part: int = 2):
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)) == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read(spark, folder, "documents")
    model = fit(docs.where(~held_out("doc_id", 4)))
    return identify(docs.select("doc_id", held_out("doc_id", 4).alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_shares")
