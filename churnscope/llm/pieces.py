"""The best ways to cut texts into the pieces of a SentencePiece model, and back.

The pieces that match a word form a lattice. A forward Viterbi pass gives the best score up to each
place. A backward A* search takes these scores as its heuristic; as they are exact, complete
segmentations come out best first.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.words import mixed

BLANK = "▁"
#: Blanks begin a word and lines are apart, so no piece reaches over the end of such a unit.
UNIT = re.compile(f"{BLANK}?[^{BLANK}\n]+|{BLANK}|\n")
MOST_UNITS = 250_000
#: Score of a byte piece, which stands for part of a character that is no piece.
BYTE_SCORE = -14.0


_STEP = np.uint64(0x9E3779B97F4A7C15)


def units_of(text: str) -> list[str]:
    return UNIT.findall(BLANK + text.replace(" ", BLANK)) if text else []


class PieceModel:
    """Pieces with log-probability scores, and segmentations by them.

    A model that was built by merges has ranks for scores; they are turned into log-probabilities by
    Zipf's law. Pieces with a blank behind another character, or with a line end, are not used.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        scores = [model.get_score(i) for i in every]
        ranked = all(s == int(s) for s in scores)
        self.scores: dict[str, tuple[float, int]] = {}
        self.bytes: dict[int, int] = {}
        self.plain = [b""] * len(scores)
        for i in every:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.plain[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.plain[i] = piece.replace(BLANK, " ").encode()
                if BLANK not in piece[1:] and "\n" not in piece:
                    self.scores[piece] = (-math.log(2 - scores[i]) - 1 if ranked else scores[i], i)
        self.longest = max(map(len, self.scores))
        hashes = np.zeros(len(self.scores), np.uint64)
        for at, piece in enumerate(self.scores):
            value = 0
            for c in piece:
                value = (value * int(_STEP) + ord(c)) % 2**64
            hashes[at] = value
        hashes, own = mixed(hashes), list(self.scores.values())
        order = np.argsort(hashes)
        self.hashes, self.hash_scores, self.hash_ids = hashes[order], np.array([x[0] for x in own])[order], np.array([x[1] for x in own])[order]
        self.forget()

    def forget(self) -> None:
        """Drop the remembered units."""
        self.at: dict[str, int] = {}
        self.best_ids: list[bytes] = []
        self.best_scores: list[float] = []
        self.gaps: list[float] = []

    def segment(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a unit (all if fewer), best first, with their scores."""
        size, scores = len(unit), self.scores
        best = [0.0] + [-math.inf] * size
        edges: list[list] = [[] for _ in range(size + 1)]
        for end in range(1, size + 1):
            own = edges[end]
            for start in range(max(0, end - self.longest), end):
                found = scores.get(unit[start:end])
                if found:
                    own.append((start, found[0], (found[1],)))
            if unit[end - 1] not in scores:
                raw = unit[end - 1].encode()
                own.append((end - 1, BYTE_SCORE * len(raw), tuple(self.bytes[b] for b in raw)))
            best[end] = max(best[s] + w for s, w, _ in own)
        heap, count, out = [(-best[size], 0, size, 0.0, None)], 0, []
        while heap and len(out) < n:
            _, _, place, behind, path = heapq.heappop(heap)
            if not place:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((behind, ids))
                continue
            for start, score, ids in edges[place]:
                count += 1
                heapq.heappush(heap, (-(behind + score + best[start]), count, start, behind + score, (ids, path)))
        return out

    def _keep(self, unit: str, ids: bytes, score: float, gap: float) -> None:
        self.at[unit] = len(self.gaps)
        self.best_ids.append(ids)
        self.best_scores.append(score)
        self.gaps.append(gap)

    def learn(self, units: set[str]) -> None:
        """Remember each new unit's best segmentation and what the second best loses against it."""
        by_size: dict[int, list[str]] = {}
        for unit in units:
            if unit not in self.at:
                by_size.setdefault(len(unit), []).append(unit)
        for size, own in sorted(by_size.items()):
            for low in range(0, len(own), 4096):
                self._learn_equal(own[low : low + 4096], size)

    def _learn_equal(self, units: list[str], size: int) -> None:
        """learn() for units of one length: the lattices of all of them at once, as arrays.

        With the best score from both ends of a lattice, every edge tells the best path through it;
        the second best path is the best one through an edge that the best path does not use.
        """
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)
        spans, hashes = [], np.zeros((len(units), size), np.uint64)
        for n in range(1, min(size, self.longest) + 1):
            hashes = hashes[:, : size - n + 1] * _STEP + codes[:, n - 1 :]
            spread = mixed(hashes)
            at = np.minimum(np.searchsorted(self.hashes, spread), len(self.hashes) - 1)
            spans.append((np.where(self.hashes[at] == spread, self.hash_scores[at], -np.inf), at))
        best, step = np.full((len(units), size + 1), -np.inf), np.zeros((len(units), size + 1), np.int64)
        rest = best.copy()
        best[:, 0] = rest[:, size] = 0
        for end in range(1, size + 1):
            for n in range(1, min(end, len(spans)) + 1):
                found = best[:, end - n] + spans[n - 1][0][:, end - n]
                step[:, end] = np.where(found > best[:, end], n, step[:, end])
                best[:, end] = np.maximum(found, best[:, end])
        for start in range(size - 1, -1, -1):
            for n in range(1, min(size - start, len(spans)) + 1):
                np.maximum(rest[:, start], rest[:, start + n] + spans[n - 1][0][:, start], out=rest[:, start])
        chosen, place, rows = np.full((len(units), size), -1, np.int64), np.full(len(units), size), np.arange(len(units))
        used = np.zeros((len(units), size), np.int64)
        open_rows = rows[np.isfinite(best[:, size])]
        while len(open_rows):
            n = step[open_rows, place[open_rows]]
            place[open_rows] -= n
            used[open_rows, place[open_rows]] = n
            open_rows = open_rows[place[open_rows] > 0]
        second = np.full(len(units), -np.inf)
        with np.errstate(invalid="ignore"):
            for n, (scores, at) in enumerate(spans, 1):
                here = used[:, : size - n + 1] == n
                chosen[:, : size - n + 1][here] = self.hash_ids[at[here]]
                through = np.where(here, -np.inf, best[:, : size - n + 1] + scores + rest[:, n:])
                np.fmax(second, np.fmax.reduce(through, 1), out=second)
        ends = np.cumsum((chosen >= 0).sum(1)).tolist()
        raw = chosen[chosen >= 0].astype("<u4").tobytes()
        for unit, a, b, score, other in zip(units, [0, *ends], ends, best[:, size].tolist(), second.tolist()):
            if score > -math.inf:
                self._keep(unit, raw[4 * a : 4 * b], score, max(score - other, 0.0))
            else:  # it has a character that is no piece
                found = self.segment(unit, 2)
                gap = found[0][0] - found[1][0] if len(found) > 1 else math.inf
                self._keep(unit, np.array(found[0][1], "<u4").tobytes(), found[0][0], gap)

    def encode(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The n best segmentations of a whole text: score and ids as little-endian unsigned 32-bit integers.

        They differ from the best in the units that lose least by it, of which n - 1 can matter.
        """
        units = units_of(text)
        self.learn(set(units))
        return self.encode_units(units, n)

    def encode_units(self, units: list[str], n: int) -> list[tuple[float, bytes]]:
        """encode() for a text's units, all of them learned."""
        at = list(map(self.at.__getitem__, units))
        parts = list(map(self.best_ids.__getitem__, at))
        total = sum(map(self.best_scores.__getitem__, at))
        out = [(total, b"".join(parts))]
        if n == 1:
            return out
        gaps = np.fromiter(map(self.gaps.__getitem__, at), float, len(at))
        ways = [(int(k), self.segment(units[k], n)) for k in np.argsort(gaps, kind="stable")[: n - 1] if gaps[k] < math.inf]
        loss = lambda choice: sum(w[0][0] - w[c][0] for c, (_, w) in zip(choice, ways))
        heap, seen = [(0.0, (0,) * len(ways))], set()
        while heap and len(out) < n + 1:
            lost, choice = heapq.heappop(heap)
            if any(choice):
                own = parts.copy()
                for c, (k, w) in zip(choice, ways):
                    own[k] = np.array(w[c][1], "<u4").tobytes()
                out.append((total - lost, b"".join(own)))
            for i, (_, w) in enumerate(ways):
                more = (*choice[:i], choice[i] + 1, *choice[i + 1 :])
                if more[i] < len(w) and more not in seen:
                    seen.add(more)
                    heapq.heappush(heap, (loss(more), more))
        return out[:n]

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.plain.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()[1:]


_models: dict[str, PieceModel] = {}


def model_at(path: str) -> PieceModel:
    """The model of a file, loaded once in each Python worker."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_texts(docs: DataFrame, model_file: str, n: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The n best segmentations of every text: id, rank (from 1), score and ids.

    ids: little-endian unsigned 32-bit integers. A text with fewer segmentations has fewer rows; a
    null text counts as empty, which has one, without pieces. Repeated rows are encoded each. An
    empty table gives an empty table.
    """
    frame = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_at(model_file)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [units_of(t or "") for t in part.column(1).to_pylist()]
                if len(model.at) > MOST_UNITS:
                    model.forget()
                model.learn(set().union(*texts))
                found = [model.encode_units(units, n) for units in texts]
                owner = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
                ranks = [r + 1 for x in found for r in range(len(x))]
                columns = [part.column(0).take(owner), pa.array(ranks, pa.int32()), *(pa.array([y[k] for x in found for y in x], kind) for k, kind in enumerate((pa.float64(), pa.binary())))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "rank", "score", "ids"])

    kind = frame.schema["id"].dataType.simpleString()
    return frame.mapInArrow(encode, f"id {kind}, rank int, score double, ids binary").withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` with the text that its column `ids` stands for; null ids give a null text.

    The text is the encoded one, but for U+2581, which stands for a blank.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_at(model_file)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [None if x is None else model.decode(x) for x in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{kinds}, text string")
