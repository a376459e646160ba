"""Sampled segmentations of texts into SentencePiece pieces, without repeats, and their decoding.

Every way to cut a text into pieces is a path through a lattice.  Its probability
is the product of its pieces' probabilities.  Each path has that log-probability
plus Gumbel noise as its perturbed score; the k paths with the highest scores are
k samples without replacement.  They are found best first: a set of paths that
share a beginning has one score, the best of its members, and is split only when
it comes first.

No piece reaches over a word's end, so all words of many texts are walked through
their lattices at the same time, a piece at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etoile.llm.shingles import mix

#: Segmentations drawn of each text.
SAMPLES = 3
#: Below 1, samples are closer to uniform; above, closer to the most likely segmentation.
SHARPNESS = 1.0
SEED = 20240229
#: Characters of text sampled at once; a longer text is sampled alone.
SLICE_CHARACTERS = 200_000

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Pieces:
    """A SentencePiece model's vocabulary as log-probabilities, by merge rank where it has no others."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in usual}
        if min(scores.values(), default=0) < -1000:  # ranks, not log-probabilities: the frequency of a piece falls with its rank
            scores = {i: -math.log(2 - s) for i, s in scores.items()}
        total = math.log(sum(map(math.exp, scores.values())))
        self.rare = SHARPNESS * (min(scores.values(), default=0.0) - total) - 1
        self.by_length: dict[int, tuple[np.ndarray, ...]] = {}  # sorted hashes, ids and log-probabilities
        texts = {i: model.id_to_piece(i) for i in usual}
        for length in sorted({len(t) for t in texts.values()}):
            ids = [i for i in usual if len(texts[i]) == length]
            codes = _codes("".join(texts[i] for i in ids)).reshape(-1, length)
            hashes = np.zeros(len(ids), np.uint64)
            for k in range(length):
                hashes = hashes * _ODD[0] + codes[:, k]
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], np.array(ids)[order], SHARPNESS * (np.array([scores[i] for i in ids])[order] - total)

    def lattice(self, words: list[str]) -> tuple[Lattice, np.ndarray]:
        """The lattice of distinct words, and each word's first node."""
        text, sizes = "".join(words), np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes) - sizes
        left = np.repeat(starts + sizes, sizes) - np.arange(len(text))  # characters up to the end of the word
        # Nodes are numbered by their distance from the end, as each needs the probabilities of those after it.
        order = np.argsort(left, kind="stable")
        number = np.empty(len(text) + 1, np.int64)
        number[order], number[-1] = np.arange(len(text)), -1

        codes = _codes(text)
        hashes, at, spelled = np.zeros(len(text), np.uint64), np.arange(len(text)), np.ones(len(text), bool)
        found = []  # position, length, piece and log-probability
        for length in range(1, max(self.by_length, default=0) + 1):
            fits = left[at] >= length
            at, hashes = at[fits], hashes[fits]
            hashes = hashes * _ODD[0] + codes[at + length - 1]
            if length in self.by_length:
                known, ids, logs = self.by_length[length]
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                found.append((at[hit], np.full(hit.sum(), length), ids[place[hit]], logs[place[hit]]))
                if length == 1:
                    spelled[at[hit]] = False
        # A character without a piece of its own is written in bytes.
        odd = np.flatnonzero(spelled)
        letters = {c: i for i, c in enumerate(sorted({text[i] for i in odd.tolist()}))}
        spellings = [[self.bytes.get(b, 0) for b in c.encode()] for c in letters]
        which = np.array([letters[text[i]] for i in odd.tolist()], np.int64)
        found.append((odd, np.ones(len(odd), np.int64), len(self.model) + which, self.rare * np.array([len(x) for x in spellings])[which] if letters else np.empty(0)))

        at, lengths, piece, logs = map(np.concatenate, zip(*found))
        node = number[at]
        by_node = np.argsort(node, kind="stable")
        at, lengths, piece, logs, node = at[by_node], lengths[by_node], piece[by_node], logs[by_node], node[by_node]
        following = np.where(lengths == left[at], -1, number[np.minimum(at + lengths, len(text))])
        first = np.searchsorted(node, np.arange(len(text) + 1))
        mass = np.zeros(len(text) + 1)  # the last one stands for the end of a word
        steps = np.searchsorted(left[order], np.arange(1, sizes.max(initial=0) + 2)).tolist()
        for a, b in zip(steps, steps[1:]):
            edges = slice(first[a], first[b])
            logs[edges] += mass[following[edges]]
            mass[a:b] = np.logaddexp.reduceat(logs[edges], first[a:b] - first[a])
        logs -= mass[node]

        shares = np.exp(logs)
        below = np.cumsum(shares)
        below -= (below - shares)[first[node]]
        others = np.zeros(len(shares))
        for k in range(1, int(np.diff(first).max(initial=1))):
            same = np.flatnonzero(node[k:] == node[:-k])
            others[same] += shares[same + k]
            others[same + k] += shares[same]
        with np.errstate(divide="ignore"):
            others = np.log(others)
        ids = np.array([*range(len(self.model)), *(i for x in spellings for i in x)], np.int32)
        ids_from = np.concatenate([np.arange(len(self.model)), len(self.model) + np.cumsum([0, *map(len, spellings)])])
        return Lattice(first, node + np.minimum(below, 1), node, following, logs, others, piece, ids_from, ids), number[starts]

    def read(self, texts: list[str]) -> tuple[Lattice, np.ndarray, np.ndarray]:
        """The lattice of the texts' words, every word's first node, and the texts' offsets into these."""
        words = [_WORD.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        place = {w: i for i, w in enumerate(dict.fromkeys(w for found in words for w in found))}
        lattice, roots = self.lattice(list(place))
        return lattice, roots[np.array([place[w] for found in words for w in found], np.int64)], np.cumsum([0, *map(len, words)])


def _codes(text: str) -> np.ndarray:
    return mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))


class Lattice(NamedTuple):
    """A position in a word is a node; its edges, one for each piece that starts there, lie together."""

    first: np.ndarray  # per node, its first edge; one more at the end
    up_to: np.ndarray  # per edge, its node's number plus the probability of this and the earlier edges
    node: np.ndarray
    following: np.ndarray  # the node that an edge leads to, -1 at the end of a word
    logs: np.ndarray  # log-probability of an edge given its node
    others: np.ndarray  # log-probability of the node's other edges
    piece: np.ndarray
    ids_from: np.ndarray  # per piece, where its ids start in ``ids``; one more at the end
    ids: np.ndarray


def _uniform(seeds: np.ndarray, *places: np.ndarray | int) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on a row's seed and a place within the row alone."""
    for place, odd in zip(places, _ODD):
        seeds = seeds + np.array(place, ndmin=1).astype(np.uint64) * odd
    return ((mix(seeds) >> np.uint64(32)).astype(float) + 0.5) / 2.0 ** 32


def _walk(lattice: Lattice, words: np.ndarray, nodes: np.ndarray, seeds: np.ndarray, places: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw a path from each node to the end of its word: the words and edges passed, in order."""
    passed, edges, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    while len(nodes):
        edge = np.searchsorted(lattice.up_to, nodes + _uniform(seeds, places, step, turn), "right")
        edge = np.clip(edge, lattice.first[nodes], lattice.first[nodes + 1] - 1)
        passed.append(words)
        edges.append(edge)
        nodes = lattice.following[edge]
        going = nodes >= 0
        words, nodes, seeds, places, step = words[going], nodes[going], seeds[going], places[going], step + 1
    passed, edges = np.concatenate(passed), np.concatenate(edges)
    order = np.argsort(passed, kind="stable")
    return passed[order], edges[order]


class _Set(NamedTuple):
    """Paths that share the first ``depth`` edges of a sample and then take none of the ``left_out`` edges."""

    score: float
    mass: float  # log-probability of the shared edges
    sample: int
    depth: int
    left_out: tuple[int, ...]


def sample_segmentations(pieces: Pieces, texts: list[str], seeds: np.ndarray, samples: int = SAMPLES) -> list[list[tuple[np.ndarray, float, float]]]:
    """Per text, up to ``samples`` distinct segmentations: (ids, log-probability, inclusion probability).

    The same text and seed give the same result, whatever the other texts.
    Log-probabilities are normalised over all segmentations of the text.  The inclusion
    probability is that of a path passing the best score left out; its inverse weights a
    sample in unbiased sums.  A text with no more segmentations than asked for gives them
    all, each with 1.
    """
    lattice, roots, offsets = pieces.read(texts)
    number = len(texts)
    text_of = np.repeat(np.arange(number), np.diff(offsets))
    found: list[list[tuple]] = [[] for _ in texts]  # per sample: words and edges passed, log-probability
    opened: list[list[_Set]] = [[] for _ in texts]
    scores = -np.log(-np.log(_uniform(seeds, 0, 0, samples)))
    mass, going = np.zeros(number), np.ones(number, bool)
    heads: list[tuple] = [(np.empty(0, np.int64),) * 2] * number
    words, nodes = np.arange(len(roots)), roots
    for turn in range(samples):
        text = text_of[words]
        passed, edges = _walk(lattice, words, nodes, seeds[text], words - offsets[text], turn)
        text = text_of[passed]
        bounds = np.searchsorted(text, np.arange(number + 1))
        # Log-probability before each edge, counted from the start of its text.
        logs = lattice.logs[edges]
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        before = mass[text] + sums[:-1] - sums[bounds[:-1]][text]
        rivals = before + lattice.others[edges]
        depths = np.arange(len(edges)) - bounds[text]
        # The rivals' own scores, given that none exceeds the score of the set they come from: Gumbel noise cut off there.
        own = rivals - np.log(np.exp(np.minimum(rivals - scores[text], 700)) - np.log(_uniform(seeds[text], depths, turn, samples + 1)))
        likely = np.flatnonzero(rivals > -np.inf)
        likely = likely[np.lexsort((-own[likely], text[likely]))]
        place = np.arange(len(likely)) - np.searchsorted(text[likely], text[likely])
        for i in likely[place < samples - turn].tolist():
            t = int(text[i])
            opened[t].append(_Set(float(own[i]), float(before[i]), turn, len(heads[t][0]) + int(depths[i]), (int(edges[i]),)))
        total = mass + sums[bounds[1:]] - sums[bounds[:-1]]
        for t in np.flatnonzero(going).tolist():
            new = slice(bounds[t], bounds[t + 1])
            found[t].append((np.concatenate([heads[t][0], passed[new]]), np.concatenate([heads[t][1], edges[new]]), float(total[t]), float(scores[t])))
        if turn == samples - 1:
            break
        starts = []
        choosing, cutting = (_uniform(seeds, turn, k, samples + 2).tolist() for k in (0, 1))
        for t in np.flatnonzero(going).tolist():
            if not opened[t]:
                going[t] = False
                continue
            best = max(opened[t])
            opened[t].remove(best)
            starts.append(_split(lattice, best, found[t], opened[t], choosing[t], cutting[t]))
            head_words, head_edges, mass[t] = starts[-1]
            heads[t], scores[t] = (head_words, head_edges), best.score
        # Go on from the edge just taken, and through all later words.
        at = [(int(w[-1]), int(lattice.following[e[-1]])) for w, e, _ in starts]
        inside = [(w, n) for w, n in at if n >= 0]
        later = [np.arange(w + 1, offsets[text_of[w] + 1]) for w, _ in at]
        later = np.concatenate(later) if later else np.empty(0, np.int64)
        words = np.concatenate([np.array([w for w, _ in inside], np.int64), later])
        nodes = np.concatenate([np.array([n for _, n in inside], np.int64), roots[later]])
    return [[(_ids(lattice, edges), total, _inclusion(total, opened[t])) for _, edges, total, _ in found[t]] for t in range(number)]


def _split(lattice: Lattice, best: _Set, found: list[tuple], opened: list[_Set], choosing: float, cutting: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Take one of a set's next edges; the edges that still remain become a set of their own."""
    words, edges = found[best.sample][:2]
    node = lattice.node[edges[best.depth]]
    choices = [e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in best.left_out]
    shares = [math.exp(x) for x in lattice.logs[choices].tolist()]
    rest = choosing * sum(shares)
    for taken, share in enumerate(shares):
        rest -= share
        if rest < 0:
            break
    if len(choices) > 1:
        mass = best.mass + math.log(sum(shares[:taken]) + sum(shares[taken + 1:]))
        score = mass - math.log(math.exp(min(mass - best.score, 700)) - math.log(cutting))
        opened.append(_Set(score, best.mass, best.sample, best.depth, (*best.left_out, choices[taken])))
    edges = edges[:best.depth + 1].copy()
    edges[-1] = choices[taken]
    return words[:best.depth + 1], edges, best.mass + float(lattice.logs[choices[taken]])


def _ids(lattice: Lattice, edges: np.ndarray) -> np.ndarray:
    pieces = lattice.piece[edges]
    starts, lengths = lattice.ids_from[pieces], lattice.ids_from[pieces + 1] - lattice.ids_from[pieces]
    ends = np.cumsum(lengths)
    return lattice.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _inclusion(mass: float, opened: list[_Set]) -> float:
    return -math.expm1(-math.exp(min(mass - max(opened).score, 700))) if opened else 1.0


_pieces = cache(Pieces)


def row_seeds(keys: list[list[int]]) -> np.ndarray:
    """A seed for each row's integer keys."""
    seeds = np.full(len(keys), SEED, np.uint64)
    for column in np.array(keys, np.int64).reshape(len(keys), -1).T:
        seeds = mix(seeds * _ODD[0] + column.astype(np.uint64))
    return seeds


def _slices(texts: list[str]) -> Iterator[slice]:
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > SLICE_CHARACTERS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


def _encode(batches: Iterator[pa.RecordBatch], path: str, samples: int) -> Iterator[pa.RecordBatch]:
    pieces = _pieces(path)
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        seeds = row_seeds([[-1 if k is None else k for k in keys] for keys in batch["keys"].to_pylist()])
        for part in _slices(texts):
            drawn = sample_segmentations(pieces, texts[part], seeds[part], samples)
            flat = [d for found in drawn for d in found]
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(d[0]) for d in flat)]), pa.int32()),
                                           pa.array(np.concatenate([d[0] for d in flat]), pa.int32()))
            each = pa.StructArray.from_arrays([ids, pa.array([d[1] for d in flat], pa.float64()), pa.array([d[2] for d in flat], pa.float64())],
                                              ["ids", "log_probability", "inclusion"])
            rows = batch.slice(part.start, part.stop - part.start)
            yield pa.RecordBatch.from_arrays(
                [rows["keys"], rows["text"], pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, drawn)]), pa.int32()), each)],
                ["keys", "text", "drawn"])


def encode_sampled(texts: DataFrame, keys: list[str], model: str, samples: int = SAMPLES) -> DataFrame:
    """Sampled segmentations of ``texts``: the key columns, text, sample (from 0), ids, log_probability, inclusion.

    ``keys`` names integer columns that identify a row and seed its samples; a missing
    key seeds as -1 does.  Rows that repeat a key and text get the same samples.  ``model`` is the path of a SentencePiece model on every executor.
    An empty or null text has one segmentation, without pieces.
    """
    known = F.array(*[F.col(k).cast("long") for k in keys]).alias("keys")
    found = texts.select(known, "text").mapInArrow(
        partial(_encode, path=model, samples=samples),
        "keys array<long>, text string, drawn array<struct<ids array<int>, log_probability double, inclusion double>>")
    named = [F.col("keys")[i].alias(k) for i, k in enumerate(keys)]
    return found.select(*named, "text", F.posexplode("drawn").alias("sample", "drawn")).select(*keys, "text", "sample", "drawn.*")


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = _pieces(path).model
    for batch in batches:
        texts = model.decode([ids or [] for ids in batch["ids"].to_pylist()])
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for as ``decoded``."""
    return encoded.mapInArrow(partial(_decode, path=model), T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
