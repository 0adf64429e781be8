"""Encode texts as SentencePiece ids by their most probable segmentations, and decode them.

A text is a path through the lattice of all vocabulary pieces that occur in it; the score
of a path is the sum of its pieces' log-probabilities. The N best paths come from a
forward Viterbi pass, which leaves at each place the best score from the start, and a
backward A* search that uses these scores as its heuristic. As they are exact, complete
paths leave the search in order, and it opens few others.

Pieces hold a space only where they begin, so no piece crosses the start of a run of
spaces, and a text can be cut there. Each distinct part is segmented once per worker,
many at a time. The N best paths of a whole text differ from its best path only in the
N - 1 parts whose second-best path loses least, so the A* search covers just these, and
their results are combined.

A unigram model states log-probabilities. A merge (BPE) model states the rank of each
piece instead; by Zipf's law its probability is taken as proportional to 1 / (rank + 2).
Characters outside the vocabulary become the pieces of their bytes.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from basketlift.llm.words import BASE, chunks

HELD_PARTS = 500_000
PARTS_AT_ONCE = 4096
SPACE_START = re.compile(r"(?<! )(?= )").split
DIFFERENCES = pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))
RESULT = (
    "doc_id long, ids array<int>, log_prob double, alternatives array<double>, "
    "differences array<array<struct<start: int, length: int, ids: array<int>>>>, decoded boolean"
)


class Pieces:
    """The vocabulary of a model file, with spaces written as spaces."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        byte = {i for i in range(size) if processor.is_byte(i)}
        plain = [i for i in range(size) if i not in byte and not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        text = {i: processor.id_to_piece(i).replace("▁", " ") for i in plain}
        score = {i: processor.get_score(i) for i in plain}
        if all(s == round(s) for s in score.values()):
            total = math.log(sum(1 / (2 - s) for s in score.values()))
            score = {i: -math.log(2 - s) - total for i, s in score.items()}
        self.ids = {text[i]: i for i in plain}
        self.scores = {text[i]: score[i] for i in plain}
        self.byte_ids = {int(processor.id_to_piece(i)[3:5], 16): i for i in byte}
        self.unknown_id = processor.unk_id()
        self.byte_score = min(self.scores.values(), default=0.0) - 1
        self.longest = max(map(len, self.ids), default=1)
        self.text = [b""] * size
        for piece, i in self.ids.items():
            self.text[i] = piece.encode()
        for value, i in self.byte_ids.items():
            self.text[i] = bytes([value])
        self.starts = np.concatenate(([0], np.cumsum([len(t) for t in self.text])))
        self.data = np.frombuffer(b"".join(self.text), np.uint8)

        known: dict[int, tuple[int, float]] = {}
        for piece, i in self.ids.items():
            h = 0
            for at, char in enumerate(piece):
                h = (h * BASE + ord(char) + 1) % 2**64
                if at + 1 == len(piece):
                    known[h] = (i, self.scores[piece])
                else:
                    known.setdefault(h, (-1, -np.inf))
        self.prefixes = np.array(sorted(known), np.uint64)
        self.prefix_ids = np.array([known[h][0] for h in sorted(known)], np.int32)
        self.prefix_scores = np.array([known[h][1] for h in sorted(known)])

    def fallback(self, char: str) -> list[int]:
        found = [self.byte_ids.get(b, self.unknown_id) for b in char.encode()]
        return [self.unknown_id] if self.unknown_id in found else found

    def ids_of(self, path: list[str]) -> list[int]:
        return [i for piece in path for i in ([self.ids[piece]] if piece in self.ids else self.fallback(piece))]

    def edges(self, text: str) -> list[list[tuple[int, float]]]:
        """For each place in a text, the pieces that end there: where they start, and their scores."""
        out: list[list[tuple[int, float]]] = [[] for _ in range(len(text) + 1)]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                score = self.scores.get(text[start:end])
                if score is not None:
                    out[end].append((start, score))
            if text[end - 1] not in self.scores:
                out[end].append((end - 1, self.byte_score * len(text[end - 1].encode())))
        return out

    def n_best(self, text: str, n: int) -> list[tuple[float, list[str]]]:
        """The n best segmentations of a text (a leading space included), best first."""
        edges = self.edges(text)
        forward = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            forward[end] = max(forward[start] + score for start, score in edges[end])
        found: list[tuple[float, list[str]]] = []
        order = 0  # of equal paths, the one nearest to its end goes first, or the search would spread over all of them
        queue = [(round(-forward[-1], 6), len(text), order, 0.0, None)]
        while queue and len(found) < n:
            _, at, _, behind, path = heapq.heappop(queue)
            if at == 0:
                pieces = []
                while path:
                    pieces.append(text[path[0] : path[1]])
                    path = path[2]
                found.append((behind, pieces))
                continue
            for start, score in edges[at]:
                order += 1
                heapq.heappush(queue, (round(-(forward[start] + score + behind), 6), start, order, score + behind, (start, at, path)))
        return sorted(found, key=lambda path: -path[0])


def parts_of(text: str) -> list[str]:
    """A text with a space before it, cut where runs of spaces start; each part without its first space."""
    if text[:1] != " " and "  " not in text:
        return text.split(" ")
    return [part[1:] for part in SPACE_START(" " + text) if part]


def best_paths(parts: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best score and second-best score of each part, its piece ids end to end, and their
    counts. Longer parts come first in ``parts``."""
    text = "".join(" " + part for part in parts)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.array([len(part) + 1 for part in parts], np.int64)
    base = np.cumsum(size) - size
    room = np.repeat(base + size, size) - np.arange(len(chars))  # characters left in the part

    width = 1 + (chars > 0x7F).astype(int) + (chars > 0x7FF) + (chars > 0xFFFF)
    alone = np.searchsorted(pieces.prefixes, chars + np.uint64(1)).clip(max=len(pieces.prefixes) - 1)
    unknown = np.flatnonzero((pieces.prefixes[alone] != chars + np.uint64(1)) | (pieces.prefix_ids[alone] < 0))
    edges = [(unknown, np.ones(len(unknown), np.int64), pieces.byte_score * width[unknown], -1 - unknown)]
    alive, h = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
    for length in range(1, pieces.longest + 1):
        fits = room[alive] >= length
        alive, h = alive[fits], h[fits]
        h = h * np.uint64(BASE) + chars[alive + length - 1] + np.uint64(1)
        at = np.searchsorted(pieces.prefixes, h).clip(max=len(pieces.prefixes) - 1)
        hit = pieces.prefixes[at] == h
        alive, h, at = alive[hit], h[hit], at[hit]
        whole = pieces.prefix_ids[at] >= 0
        own = alive[whole]
        edges.append((own, np.full(len(own), length), pieces.prefix_scores[at[whole]], pieces.prefix_ids[at[whole]].astype(np.int64)))
    first, length, score, piece = (np.concatenate(x) for x in zip(*edges))

    part = np.repeat(np.arange(len(parts)), size)[first]
    end = first - base[part] + length  # place in the part, of which there is one more than characters
    rank = np.argsort(part.astype(np.uint16), kind="stable")
    rank = rank[np.argsort(end[rank].astype(np.uint16) if size[0] < 65536 else end[rank], kind="stable")]
    part, end, length, score, piece = part[rank], end[rank], length[rank], score[rank], piece[rank]
    node = base + np.arange(len(parts))
    to = node[part] + end
    start = to - length
    best, second = np.full(len(chars) + len(parts), -np.inf), np.full(len(chars) + len(parts), -np.inf)
    edge = np.zeros(len(best), np.int64)
    best[node] = 0
    cuts = np.searchsorted(end, np.arange(1, int(size[0]) + 2)).tolist()
    heads = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
    head_cuts = np.searchsorted(heads, cuts).tolist()
    for low, high, a, b in zip(cuts, cuts[1:], head_cuts, head_cuts[1:]):
        group = heads[a:b] - low
        at = to[heads[a:b]]
        paths = best[start[low:high]] + score[low:high]
        top = np.maximum.reduceat(paths, group)
        chosen = np.flatnonzero(paths == np.repeat(top, np.diff(np.append(group, high - low))))
        edge[to[low + chosen]] = low + chosen
        paths[edge[at] - low] = -np.inf
        best[at] = top
        second[at] = np.maximum.reduceat(np.maximum(paths, second[start[low:high]] + score[low:high]), group)

    found = []  # walk back from the ends, all parts at once
    left, who = size.copy(), np.arange(len(parts))
    while len(who):
        via = edge[node[who] + left[who]]
        left[who] -= length[via]
        found.append(np.stack([who, left[who], piece[via]]))
        who = who[left[who] > 0]
    who, begin, ids = np.concatenate(found, axis=1)
    rank = np.lexsort((begin, who))
    who, ids = who[rank], ids[rank]
    if (ids < 0).any():
        spelled = [[i] if i >= 0 else pieces.fallback(text[-1 - i]) for i in ids.tolist()]
        who = np.repeat(who, [len(s) for s in spelled])
        ids = np.array([i for s in spelled for i in s], np.int64)
    ends = node + size
    return best[ends], second[ends], ids.astype(np.int32), np.bincount(who, minlength=len(parts))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all items of some runs, in order."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Segmenter:
    """Segments texts, and remembers up to HELD_PARTS distinct parts between calls."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self.forget()

    def forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.best, self.second = np.zeros(0), np.zeros(0)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.searched: dict[str, list[tuple[float, list[int]]]] = {}

    def learn(self, new: list[str]) -> None:
        """Segment the parts numbered last."""
        before, held, found = len(self.best), len(self.ids), [self.ids]
        self.best, self.second = np.append(self.best, np.zeros(len(new))), np.append(self.second, np.zeros(len(new)))
        self.first, self.count = (np.append(x, np.zeros(len(new), np.int64)) for x in (self.first, self.count))
        order = sorted(range(len(new)), key=lambda i: -len(new[i]))
        for i in range(0, len(new), PARTS_AT_ONCE):
            rows = order[i : i + PARTS_AT_ONCE]
            at = before + np.array(rows)
            self.best[at], self.second[at], ids, count = best_paths([new[row] for row in rows], self.pieces)
            self.first[at], self.count[at] = held + np.cumsum(count) - count, count
            found.append(ids)
            held += len(ids)
        self.ids = np.concatenate(found)

    def search(self, part: str) -> list[tuple[float, list[int]]]:
        """Scores and ids of the n best segmentations of a part. Of equally good ones, that
        which ``learn`` found comes first."""
        if part not in self.searched:
            found = self.pieces.n_best(" " + part, self.n)
            number = self.number[part]
            own = self.ids[self.first[number] : self.first[number] + self.count[number]].tolist()
            others = [ids for ids in (self.pieces.ids_of(path) for _, path in found) if ids != own]
            self.searched[part] = list(zip([score for score, _ in found], [own, *others]))
        return self.searched[part]

    def ranked(self, parts: list[str]) -> list[tuple[float, tuple[int, ...]]]:
        """The n best scores of some parts in a row, each with the rank of the segmentation
        that it takes of each part."""
        sums: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
        for part in parts:
            both = ((a + b, (*ranks, rank)) for a, ranks in sums for rank, (b, _) in enumerate(self.search(part)))
            sums = heapq.nlargest(self.n, both, key=itemgetter(0))
        return sums

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[float]], list[list[list[dict]]]]:
        """Ids of all texts end to end, where each text's start, best scores, the n best
        scores, and how the ids of each of these n differ from the best."""
        if len(self.number) > HELD_PARTS:
            self.forget()
        before = len(self.number)
        cut = [parts_of(text) for text in texts]
        numbers = [np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts)) for parts in cut]
        new = list(self.number)[before:]
        if new:
            self.learn(new)
        of = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        sizes = self.count[of]
        ids = self.ids[ragged(self.first[of], sizes)]
        at = np.concatenate(([0], np.cumsum([len(x) for x in numbers]))).astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))[at]
        totals, ranked, differences = np.zeros(len(texts)), [], []
        for i, (parts, own) in enumerate(zip(cut, numbers)):
            totals[i] = self.best[own].sum()
            loss = self.best[own] - self.second[own]
            close = np.sort(np.argpartition(loss, self.n - 2)[: self.n - 1]) if len(loss) >= self.n else np.arange(len(loss))
            rest = totals[i] - self.best[own[close]].sum()
            near = [parts[j] for j in close]
            found = self.ranked(near)
            ranked.append([rest + score for score, _ in found])
            length = self.count[own]
            place = list(zip(near, (np.cumsum(length) - length)[close].tolist(), length[close].tolist()))
            differences.append(
                [[{"start": a, "length": size, "ids": self.search(part)[rank][1]} for rank, (part, a, size) in zip(ranks, place) if rank] for _, ranks in found]
            )
        return ids, starts, totals, ranked, differences


def decoded(ids: np.ndarray, starts: np.ndarray, pieces: Pieces) -> list[bytes]:
    """The UTF-8 text of each run of ids, without the space that encoding puts first."""
    sizes = pieces.starts[ids + 1] - pieces.starts[ids]
    data = pieces.data[ragged(pieces.starts[ids], sizes)].tobytes()
    cuts = np.concatenate(([0], np.cumsum(sizes)))[starts].tolist()
    return [data[a + 1 : b] for a, b in zip(cuts, cuts[1:])]


def segmentations(docs: DataFrame, model_path: str, n: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text of ``docs``, and decode it again.

    ``model_path``: a SentencePiece model without text normalisation, which the driver can
    read. Returns doc_id, ids (the best segmentation), log_prob (its score), alternatives
    (scores of the n best segmentations, best first; fewer if there are no more),
    differences (for each of these, the runs of ids in which it differs from ``ids``: from
    place ``start`` on, others stand for ``length`` of them; ``all_segmentations`` writes
    them out) and decoded (whether the ids give back exactly this text). A null or empty text has no
    ids, score 0 and no alternatives, and counts as decoded. Rows are independent of each
    other, so repeated rows and null ids are kept as they are.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(Pieces(shared.value), n)
        for part, _, _ in chunks(batches, "text"):
            texts = part.column("text").to_pylist()
            some = [i for i, text in enumerate(texts) if text]
            ids, starts, totals, ranked, differences = segmenter([texts[i] for i in some])
            same = [True] * len(texts)
            for i, text in zip(some, decoded(ids, starts, segmenter.pieces)):
                same[i] = text == texts[i].encode()
            counts, scores = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            others, changes = [[] for _ in texts], [[] for _ in texts]
            counts[some], scores[some] = np.diff(starts), totals
            for i, own, differing in zip(some, ranked, differences):
                others[i], changes[i] = own, differing
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids))
            columns = [part.column("doc_id"), lists, pa.array(scores), pa.array(others, pa.list_(pa.float64())), pa.array(changes, DIFFERENCES), pa.array(same)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "log_prob", "alternatives", "differences", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, RESULT)


def all_segmentations(found: DataFrame) -> DataFrame:
    """doc_id, rank (0 for the best), ids and log_prob of each segmentation in a result of
    ``segmentations``. Null and empty texts have none."""
    each = found.select("doc_id", F.col("ids").alias("best"), F.posexplode(F.arrays_zip("alternatives", "differences")).alias("rank", "one"))

    def replaced(ids: Column, run: Column) -> Column:
        return F.concat(F.slice(ids, 1, run["start"]), run["ids"], F.slice(ids, run["start"] + run["length"] + 1, F.size(ids)))

    ids = F.aggregate(F.reverse("one.differences"), F.col("best"), replaced)  # from the last, so that places hold
    return each.select("doc_id", "rank", ids.alias("ids"), F.col("one.alternatives").alias("log_prob"))


def decoded_texts(table: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add to ``table`` the text that each row's ids stand for.

    ``model_path``: the model that encoded them, which the driver can read. The space that
    encoding puts first is taken off. Ids of control pieces and of the unknown piece give
    no text, bytes that are not UTF-8 give U+FFFD, and null ids give null.
    """
    with open(model_path, "rb") as file:
        shared = table.sparkSession.sparkContext.broadcast(file.read())
    names = [*table.columns, text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = Pieces(shared.value).text
        for batch in batches:
            ids = batch.column(ids_col).to_pylist()
            texts = [own if own is None else b"".join([piece[i] for i in own]).removeprefix(b" ").decode(errors="replace") for own in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return table.mapInArrow(run, StructType([*table.schema.fields, StructField(text_col, StringType())]))
