"""Language of texts and of the passages within them.

Each language has log-probabilities of letter sequences (three and four bytes,
within words).  A word scores in each language the sum over its sequences; the
script it is written in rules out languages that hardly use that script.  The
best labelling of all words of a text, where every change of language costs a
penalty, gives the spans (Viterbi's algorithm).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etoile.llm.shingles import text_segments

#: Documents per language that a model is fitted on; taken in the order of a hash of doc_id.
SAMPLE_DOCUMENTS = 1500
#: Shares of a language that are ranked apart before the whole, so that no task sorts all of a frequent one.
RANKED_SHARES = 64
#: What a change of language costs, in natural logarithms of probability.
SWITCH_PENALTY = 15.0
#: A script is a candidate for a language if this share of the language's words is written in it.
LEAST_SCRIPT_SHARE = 0.01
#: A label is corrected where another language has this share of a text's letters and the whole text is
#: this much likelier in it, in natural logarithms; a few words never are.
SURE_SHARE = 0.9
SURE_MARGIN = 100.0
#: Bytes of text judged at once; longer texts are judged in parts cut at white space.
PART_BYTES = 1_000_000
UNKNOWN = "und"

_BITS = 17
_SIZE = 2 << _BITS

#: Where the ranges of code points of each script begin, up to the next.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "other"), (0x0750, "Arabic"), (0x0780, "other"), (0x08A0, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai and Lao"),
    (0x0F00, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x2C60, "Latin"), (0x2C80, "other"), (0x2DE0, "Cyrillic"), (0x2E00, "other"), (0x2E80, "Han"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xA640, "Cyrillic"), (0xA6A0, "other"), (0xA720, "Latin"), (0xA800, "other"), (0xAC00, "Hangul"), (0xD800, "other"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "other"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "other"),
    (0xFE70, "Arabic"), (0xFF00, "other"), (0x20000, "Han"), (0x40000, "other"),
]
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@cache
def _letter_points() -> np.ndarray:
    """Which code points are letters, or marks that belong to one."""
    return np.array([category(chr(c))[0] in "LM" for c in range(0x110000)])


def _points(data: np.ndarray) -> np.ndarray:
    """The code points of UTF-8 bytes."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower-case letters as bytes of the same positions; all other bytes become 0."""
    table = np.zeros(256, np.uint8)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    out = table[data]
    high = data >= 0x80
    if high.any():
        sizes = np.diff(np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)))
        high &= np.repeat(_letter_points()[_points(data)], sizes)
        out[high] = data[high]
        capital = np.zeros(len(data), bool)  # of Latin-1: the byte after 0xC3
        capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[capital] += 0x20
    return out


def _words(letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = letters > 0
    first, last = inside.copy(), inside.copy()
    breaks = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(letters))]
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    last[:-1] &= ~inside[1:]
    last[breaks - 1] = inside[breaks - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _sequences(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, the table rows of the three and four bytes around it."""
    around = np.zeros(len(letters) + 3, np.uint32)
    around[1:-2] = letters
    before, here, after, beyond = around[:-3], around[1:-2], around[2:-1], around[3:] * (around[2:-1] > 0)
    three = before << np.uint32(16) | here << np.uint32(8) | after
    four = three << np.uint32(8) | beyond
    down = np.uint32(32 - _BITS)
    return (three * np.uint32(2654435761)) >> down, ((four * np.uint32(2246822519)) >> down) + np.uint32(1 << _BITS)


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of the letter at each start."""
    place = np.cumsum((data & 0xC0) != 0x80) - 1
    return _SCRIPT[np.searchsorted(_STARTS, _points(data)[place[starts]], "right") - 1]


def _count(table: pa.Table) -> pa.Table:
    """How often one language's sample holds each letter sequence and script."""
    counts, scripts = np.zeros(_SIZE), np.zeros(len(_NAMES))
    for _, _, data, offsets in text_segments(table["text"].combine_chunks(), PART_BYTES):
        letters = _letters(data)
        for rows in _sequences(letters):
            counts += np.bincount(rows[letters > 0], minlength=_SIZE)
        scripts += np.bincount(_scripts(data, _words(letters, offsets)[0]), minlength=len(_NAMES))
    return pa.table({"lang": table["lang"][:1], "counts": pa.array([counts.astype("<f4").tobytes()], pa.binary()),
                     "scripts": pa.array([scripts.tolist()], pa.list_(pa.float64()))})


class LanguageModel:
    """Languages in alphabetical order, their scores per letter sequence, and the scripts each may use."""

    def __init__(self, langs: list[str], counts: np.ndarray, scripts: np.ndarray):
        smooth = counts + 0.5
        logs = np.log(smooth / smooth.sum(1, keepdims=True)).T
        self.langs = langs
        #: Languages whose sample outweighs the smoothing; texts of others are easily taken for one of these.
        self.well_known = [lang for lang, n in zip(langs, counts.sum(1)) if n >= _SIZE / 2]
        self.scores = (logs - logs.mean(1, keepdims=True)).astype(np.float32)
        allowed = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
        self.excluded = np.where(allowed | ~allowed.any(0), 0, -1e4).T.astype(np.float32)

    def label(self, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The language of each word; ``rows`` are the texts' offsets into the words.

        All texts advance together, a word at a time, longest texts first.
        """
        lengths = np.diff(rows)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = rows[:-1][order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        changed = np.zeros(scores.shape, bool)
        best_before = np.zeros(len(scores), np.int8 if len(self.langs) < 128 else np.int32)
        total = np.zeros((len(order), len(self.langs)), np.float32)
        for step, n in enumerate(active.tolist()):
            word, now = begin[:n] + step, total[:n]
            best_before[word] = now.argmax(1)
            switched = now.max(1, keepdims=True) - SWITCH_PENALTY
            changed[word] = now < switched
            np.maximum(now, switched, out=now)
            now += scores[word]
        labels = np.zeros(len(scores), np.int64)
        state = total.argmax(1)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            word = begin[:n] + step
            labels[word] = state[:n]
            state[:n] = np.where(changed[word, state[:n]], best_before[word], state[:n])
        return labels

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """How likely each row is in each language, and spans of one language: row, start and end in bytes, language, bytes of letters."""
        letters = _letters(data)
        starts, ends = _words(letters, offsets)
        if not len(starts):
            return np.zeros((len(offsets) - 1, len(self.langs))), *(np.empty(0, np.int64),) * 5
        places = np.flatnonzero(letters)
        each = sum(self.scores[table_rows[places]] for table_rows in _sequences(letters))
        # Only letters are left, so a word's run up to where the next one starts.
        scores = np.add.reduceat(each, np.searchsorted(places, starts), axis=0) + self.excluded[_scripts(data, starts)]
        rows = np.searchsorted(starts, offsets)
        labels = self.label(scores, rows)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
        first = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])))
        last = np.append(first[1:], len(starts)) - 1
        totals = np.concatenate([np.zeros((1, len(self.langs))), np.cumsum(scores, axis=0, dtype=np.float64)])[rows]
        return np.diff(totals, axis=0), row[first], starts[first], ends[last], labels[first], np.add.reduceat(ends - starts, first)


def _judge(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each text's likelihood by language, its language, that language's share of the letters, and the spans."""
    n, langs = len(texts), len(model.langs)
    likely, share = np.zeros((n, langs)), np.zeros(n * langs)
    passed = np.zeros(n, np.int64)  # characters of each text before the part at hand
    found = [(np.empty(0, np.int64),) * 4]
    for rows, _, data, offsets in text_segments(texts, PART_BYTES):
        totals, row, start, end, lang, size = model.spans(data, offsets)
        np.add.at(likely, rows, totals)
        share += np.bincount(rows[row] * langs + lang, size, n * langs)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        shift = (passed[rows] - characters[offsets[:-1]])[row]
        found.append((rows[row], characters[start] + shift, characters[end] + shift, lang))
        passed[rows] += np.diff(characters[offsets])
    row, start, end, lang = map(np.concatenate, zip(*found))
    fresh = np.ones(len(row), bool)  # spans that two parts of a text cut in two are joined again
    fresh[1:] = (row[1:] != row[:-1]) | (lang[1:] != lang[:-1])
    last = np.append(fresh[1:], True)
    names = pa.array(model.langs, pa.string())
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row[fresh], np.arange(n + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start[fresh]), pa.array(end[last[:len(row)]]), names.take(pa.array(lang[fresh]))], ["start", "end", "lang"]))
    share = share.reshape(n, langs)
    return likely, share.argmax(1), share.max(1) / np.maximum(share.sum(1), 1), spans


def _identify(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    langs = pa.array(model.value.langs, pa.string())
    for batch in batches:
        _, lang, score, spans = _judge(batch["text"], model.value)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["has_letter"], langs.take(pa.array(lang)), pa.array(score), spans],
                                         ["doc_id", "has_letter", "lang_pred", "score", "spans"])


def _fill(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    langs, well_known = model.value.langs, set(model.value.well_known)
    for batch in batches:
        column = batch.schema.get_field_index("lang")
        likely, best, score, _ = _judge(batch["text"], model.value)
        filled = []
        for i, given in enumerate(batch["lang"].to_pylist()):
            wrong = given in well_known and score[i] >= SURE_SHARE and likely[i, best[i]] - likely[i, langs.index(given)] >= SURE_MARGIN
            filled.append(langs[best[i]] if given is None or wrong else given)
        yield batch.set_column(column, batch.schema.field(column), pa.array(filled, batch.schema.field(column).type))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(spark: SparkSession, documents: DataFrame, usable: Callable[[str], Column]) -> LanguageModel | None:
    """Fit on at most SAMPLE_DOCUMENTS documents of each value of ``lang`` whose doc_id is ``usable``; None without any."""
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & usable("doc_id"))
    chosen = known.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(RANKED_SHARES)).alias("share"))
    for group in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS)
    chosen = chosen.select("doc_id")
    counted = (known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
               .groupBy("lang").applyInArrow(_count, "lang string, counts binary, scripts array<double>").collect())
    if not counted:
        return None
    counted.sort(key=lambda r: r["lang"])
    return LanguageModel([r["lang"] for r in counted], np.stack([np.frombuffer(r["counts"], "<f4") for r in counted]).astype(float),
                         np.array([r["scripts"] for r in counted]))


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each text of ``documents(doc_id, text)``: doc_id, lang_pred, score, spans.

    ``lang_pred`` is the language of most letters and ``score`` its share of them.
    ``spans`` lists the passages (start, end, lang) with positions in code points.
    Texts of more than PART_BYTES are judged in parts, so that memory does not depend on the longest.
    A text that is null or has no letter, or any text without a model, is ``und`` with
    score 0 and no spans.  Every row gets a result; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", has_letter(F.col("text")).alias("has_letter"))
    spans = "array<struct<start long, end long, lang string>>"
    if model is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.expr(f"cast(array() as {spans})").alias("spans"))
    found = texts.mapInArrow(partial(_identify, model=spark.sparkContext.broadcast(model)),
                             f"doc_id long, has_letter boolean, lang_pred string, score double, spans {spans}")
    return found.select(
        "doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("has_letter"), F.col("spans")).otherwise(F.expr(f"cast(array() as {spans})")).alias("spans"))


def fill_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with the language of each text in ``lang``; without a model ``lang`` stays as it is.

    A missing language is filled in.  A given one is corrected where almost all of the text is in
    another language and the text is far likelier in it, if the model knows the given language well
    enough to tell.
    Each row is decided by its own text, whether or not its doc_id is null or repeats.
    """
    if model is None:
        return documents
    return documents.mapInArrow(partial(_fill, model=spark.sparkContext.broadcast(model)), documents.schema)
