"""Samples distinct segmentations of texts into the pieces of a SentencePiece model.

The ways to cut a text into pieces form a lattice, and each way has a
probability.  Gumbel top-k sampling (Kool et al., 2019) adds noise to the log
probabilities and takes the ``k`` largest, which draws without replacement.  The
noisy values needn't be computed for every way: for a whole branch of the
lattice, the largest of them can be drawn at once, and below a branch the
values are drawn given that largest one.  So the search is A* with exact bounds
(Maddison et al., 2014): it follows the best branch down, leaves the branches
beside it in a queue, and every path that it completes is the next sample.

Pieces never reach across the start of a word, so the lattice of a text is a
chain of the lattices of its words, and these are kept, because words repeat.
All words of a batch take their steps at the same time, as arrays.

The random numbers depend on a row's key only, so a repeated task, another
batch size or another cluster gives the same samples.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from symseries.llm.columns import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters of text that are sampled at the same time; a longer text goes alone.
BATCH_CHARS = 1 << 17
#: Lattice edges that a worker keeps (about 30 bytes each, with their nodes and words).
KEPT_EDGES = 2_000_000

#: Entries in the tables that lead from a string's hash to its piece, as a power of two.
TABLE_BITS = 20

SAMPLES = "sample int, ids array<int>, log_prob double, score double, inclusion double, restored boolean"


def mixed(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 random numbers of some states."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, without either, from random 64-bit ones."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def below(top, loc: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The largest noisy value of branches with log probability ``loc``, given that it is less than ``top``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(np.isneginf(loc), -np.inf, loc - np.log(np.exp(loc - top) - np.log(u)))


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


class Lattices:
    """The lattices of all words met so far, as one graph; node 0 is the end of every word.

    Models trained by merging have merge ranks and no probabilities.  A piece
    therefore weighs ``-smoothing * log(id + 2)``, as ids follow frequency.
    """

    def __init__(self, model: bytes, smoothing: float = 1.0):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = pieces.get_piece_size()
        names = [pieces.id_to_piece(i) for i in range(n)]
        weight = [-smoothing * math.log(i + 2) for i in range(n)]
        plain = [i for i in range(n) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.weight = np.array(weight)
        self.longest = max(len(names[i]) for i in plain)
        self.bytes = {int(names[i][3:5], 16): i for i in range(n) if pieces.is_byte(i)}
        hashes, beginnings = self.whole_hashes([names[i] for i in plain])
        order = np.argsort(hashes)
        self.hashed, self.hashed_id = hashes[order], np.array(plain, np.int32)[order]
        slots = np.bincount((self.hashed >> np.uint64(64 - TABLE_BITS)).astype(np.int64), minlength=1 << TABLE_BITS)
        self.in_slot, self.slot_start = slots.astype(np.uint8), (np.cumsum(slots) - slots).astype(np.int32)
        self.goes_on = np.zeros(1 << TABLE_BITS, bool)  # whether a longer piece may begin with a string
        self.goes_on[beginnings >> np.uint64(64 - TABLE_BITS)] = True
        if len(self.bytes) < 256:
            raise ValueError("the model must be able to spell any byte")
        self.text = [b"" if i not in plain else names[i].replace(SPACE, " ").encode() for i in range(n)]
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.first = np.zeros(KEPT_EDGES, np.int64)  # of each node's edges; one entry more than nodes
        # of each edge: the chance of it and those before it, its log probability, its piece and next node
        self.share, self.log_prob = (np.empty(KEPT_EDGES, np.float32) for _ in range(2))
        self.piece, self.target = (np.empty(KEPT_EDGES, np.int32) for _ in range(2))
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, int] = {}
        self.n_nodes, self.n_edges = 1, 0

    def _put(self, start: int, **columns: np.ndarray) -> None:
        """Write values from ``start`` on, into twice the room if it has run out."""
        for name, values in columns.items():
            held, end = getattr(self, name), start + len(values)
            if end > len(held):
                held = np.concatenate([held[:start], np.empty(2 * end - start, held.dtype)])
                setattr(self, name, held)
            held[start:end] = values

    def edges_beside(self, edge: int) -> tuple[int, int]:
        """The range of edges that leave the same node as ``edge``."""
        node = int(np.searchsorted(self.first[: self.n_nodes + 1], edge, side="right"))
        return int(self.first[node - 1]), int(self.first[node])

    def nodes(self, words: list[str]) -> np.ndarray:
        """The first node of each word."""
        nodes = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(nodes < 0).tolist()
        if unknown and self.n_edges > KEPT_EDGES:
            self.clear()
            unknown = range(len(words))
        if unknown:
            new = [words[i] for i in unknown]
            self._add(list(dict.fromkeys(new)))
            nodes[unknown] = np.fromiter(map(self.words.__getitem__, new), np.int64, len(new))
        return nodes

    @staticmethod
    def hashes(chars: np.ndarray, length: int, at: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        """Hashes of the strings of ``length`` characters from each place, given those of the strings one shorter."""
        return mixed((before if length > 1 else np.uint64(0)) + (chars[at + length - 1].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))

    def whole_hashes(self, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each name, and those of all shorter strings that names begin with."""
        sizes = np.fromiter(map(len, names), np.int64, len(names))
        chars, starts = codes("".join(names)), np.cumsum(sizes) - sizes
        found, at, h, beginnings = np.zeros(len(names), np.uint64), np.arange(len(names)), None, []
        for length in range(1, self.longest + 1):
            inside = sizes[at] >= length
            at, h = at[inside], h if h is None else h[inside]
            found[at] = h = self.hashes(chars, length, starts[at], h)
            beginnings.append(h[sizes[at] > length])
        return found, np.concatenate(beginnings)

    def matches(self, chars: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The piece of each length from each place, or -1; ``left`` is the number of characters up to the word's end."""
        found = np.full((len(chars), min(self.longest, int(left.max()))), -1, np.int32)
        at, h = np.arange(len(chars)), None
        for length in range(1, found.shape[1] + 1):
            h = self.hashes(chars, length, at, h)
            slot = (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            maybe, step = np.flatnonzero(self.in_slot[slot]), 0
            while len(maybe):
                entry = self.slot_start[slot[maybe]] + step
                real = self.hashed[entry] == h[maybe]
                found[at[maybe[real]], length - 1] = self.hashed_id[entry[real]]
                step += 1
                maybe = maybe[~real & (self.in_slot[slot[maybe]] > step)]
            longer = np.flatnonzero(self.goes_on[slot] & (left[at] > length))
            at, h = at[longer], h[longer]
        return found

    def _add(self, words: list[str]) -> None:
        """Build the lattices of new words together, with a node for each character."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars, starts = codes("".join(words)), np.cumsum(sizes) - sizes
        left = np.repeat(starts + sizes, sizes) - np.arange(len(chars))
        piece = self.matches(chars, left)
        spelled = np.flatnonzero(piece[:, 0] < 0)  # characters without a piece are written in bytes
        spelling = {c: [self.bytes[b] for b in chr(c).encode("utf-8", "replace")] for c in np.unique(chars[spelled]).tolist()}
        if len(spelled):
            piece[spelled, 0] = [spelling[c][0] for c in chars[spelled].tolist()]

        place, width = np.nonzero(piece[:, ::-1] >= 0)  # long pieces first, as they are likely
        width = piece.shape[1] - 1 - width
        piece = piece[place, width]
        weight = self.weight[piece]
        in_bytes = np.flatnonzero((width == 0) & np.isin(place, spelled)) if len(spelled) else spelled
        for edge in in_bytes.tolist():
            weight[edge] = self.weight[spelling[int(chars[place[edge]])]].sum()
        ends = left[place] == width + 1
        onward = np.where(ends, len(chars), place + width + 1)

        # log weight of all ways from a place to its word's end, from the ends backwards; the last entry is the end
        rest = np.zeros(len(chars) + 1)
        distance = left[place]
        order = np.argsort(distance.astype(np.uint16) if len(chars) < 1 << 16 or left.max() < 1 << 16 else distance, kind="stable")
        froms, ways_on, gains = place[order], onward[order], weight[order]
        bounds = np.searchsorted(left[froms], np.arange(1, int(left.max()) + 2))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            at, ways = froms[low:high], gains[low:high] + rest[ways_on[low:high]]
            heads = np.flatnonzero(np.diff(at, prepend=-1))
            top = np.maximum.reduceat(ways, heads)
            sums = np.add.reduceat(np.exp(ways - np.repeat(top, np.diff(heads, append=len(at)))), heads)
            rest[at[heads]] = top + np.log(sums)

        base = self.n_nodes
        log_prob = weight + rest[onward] - rest[place]
        target = np.where(ends, 0, base + onward)
        chain_piece, chain_target = [], []
        for edge in in_bytes.tolist():
            to = int(target[edge])
            for i in reversed(spelling[int(chars[place[edge]])][1:]):
                chain_piece.append(i)
                chain_target.append(to)
                to = base + len(chars) + len(chain_piece) - 1
            target[edge] = to
        chain = base + len(chars) + np.arange(len(chain_piece))
        count = np.concatenate([np.bincount(place, minlength=len(chars)), np.ones(len(chain), np.int64)])
        log_prob = np.minimum(np.concatenate([log_prob, np.zeros(len(chain))]), 0.0)
        chance = np.exp(log_prob)
        running, last = np.cumsum(chance), np.cumsum(count)
        share = running - np.repeat(np.concatenate([[0.0], running[last[:-1] - 1]]), count)
        share[last - 1] = 1.0
        self._put(self.n_nodes + 1, first=self.n_edges + last)
        self._put(self.n_edges, share=share, log_prob=log_prob, piece=np.concatenate([piece, np.array(chain_piece, np.int32)]),
                  target=np.concatenate([target, np.array(chain_target, np.int64)]))
        self.n_nodes, self.n_edges = self.n_nodes + len(count), self.n_edges + len(share)
        self.words.update(zip(words, (base + starts).tolist()))

    def walk(self, nodes: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each node to its word's end: all edges, way by way, and the length of each way."""
        nodes, states, steps = nodes.copy(), states.copy(), []
        alive = np.flatnonzero(nodes)
        while len(alive):
            states[alive] = state = mixed(states[alive] + np.uint64(0x9E3779B97F4A7C15))
            edge, draw = self.first[nodes[alive]], uniform(state)
            later = np.flatnonzero(self.share[edge] <= draw)
            while len(later):
                edge[later] += 1
                later = later[self.share[edge[later]] <= draw[later]]
            steps.append((alive, edge))
            nodes[alive] = to = self.target[edge]
            alive = alive[to > 0]
        lengths = np.zeros(len(nodes), np.int64)
        for alive, _ in steps:
            lengths[alive] += 1
        starts = np.cumsum(lengths) - lengths
        edges = np.zeros(int(lengths.sum()), np.int64)
        for i, (alive, edge) in enumerate(steps):
            edges[starts[alive] + i] = edge
        return edges, lengths

    def decode(self, ids) -> str:
        """The text of some pieces, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Way:
    """One sampled segmentation of a text, and the branches beside it that no sample has taken yet."""

    __slots__ = ("edges", "word", "before", "beside", "taken", "score", "log_prob")

    def __init__(self, edges, word, before, beside, score, log_prob, taken=None):
        self.edges, self.word, self.before, self.beside = edges, word, before, beside
        self.score, self.log_prob, self.taken = score, log_prob, taken or {}


def sample(lattices: Lattices, texts: list[str], seeds: list[int], k: int) -> list[tuple[list[Way], float]]:
    """Up to ``k`` ways for each text, best score first, and the score of the best way left."""
    words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    nodes = lattices.nodes([w for ws in words for w in ws])
    ends = np.cumsum(sizes)
    of_text = [nodes[e - n : e] for n, e in zip(sizes.tolist(), ends.tolist())]
    base = np.array(seeds, np.uint64)
    tops = -np.log(-np.log(uniform(mixed(base))))
    found: list[list[Way]] = [[] for _ in texts]
    # what to draw anew: text, first word, node to start from in it, and the way it leaves: way, place, edge
    tasks = [(i, 0, None, None, 0, 0) for i in range(len(texts))]
    for turn in range(k):
        if not tasks:
            break
        starts, states, spans = [], [], []
        for i, word, node, *_ in tasks:
            part = of_text[i][word:]
            if node is not None:
                part = part.copy()
                part[0] = node
            starts.append(part)
            spans.append(len(part))
            states.append(base[i] + (np.arange(word, word + len(part), dtype=np.uint64) * np.uint64(k) + np.uint64(turn)) * np.uint64(0xD1342543DE82EF95))
        edges, lengths = lattices.walk(np.concatenate(starts), mixed(np.concatenate(states)))
        word_of = np.repeat(np.concatenate([np.arange(t[1], t[1] + n) for t, n in zip(tasks, spans)]), lengths)
        stops = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(spans)]
        start = 0
        log_probs = lattices.log_prob[edges].astype(np.float64)
        with np.errstate(divide="ignore"):
            others = np.log(-np.expm1(log_probs))  # of the edges beside each; a lone edge has none
        sizes_of = np.diff(stops, prepend=0)
        place_in = np.arange(len(edges)) - np.repeat(stops - sizes_of, sizes_of)
        state = mixed(base[[t[0] for t in tasks]] + np.uint64(turn + 1))
        luck = uniform(mixed(np.repeat(state, sizes_of) + place_in.astype(np.uint64)))
        for (i, _, node, way, place, edge), stop in zip(tasks, stops.tolist()):
            tail, gains, words_of_tail = edges[start:stop], log_probs[start:stop], word_of[start:stop]
            if way is None:
                score, prefix = float(tops[i]), 0.0
            else:
                score, prefix = float(way.beside[place]), float(way.before[place] + lattices.log_prob[edge])
            sums = np.cumsum(gains)
            before = prefix + sums - gains
            beside = below(score, before + others[start:stop], luck[start:stop])
            total = prefix + (float(sums[-1]) if len(sums) else 0.0)
            if way is None:
                found[i].append(Way(tail, words_of_tail, before, beside, score, total))
            else:
                taken = [*way.taken.get(place, [int(way.edges[place])]), edge]
                low, high = lattices.edges_beside(edge)
                chances = np.exp(lattices.log_prob[low:high].astype(np.float64))
                chances[np.array(taken) - low] = 0.0
                mass = float(chances.sum())
                rest = below(score, np.array([way.before[place] + (math.log(mass) if mass > 0 else -np.inf)]), uniform(mixed(base[i : i + 1] - np.uint64(turn))))
                way.beside[place] = -np.inf
                found[i].append(Way(
                    np.concatenate([way.edges[:place], [edge], tail]), np.concatenate([way.word[: place + 1], words_of_tail]),
                    np.concatenate([way.before[: place + 1], before]), np.concatenate([np.full(place, -np.inf), rest, beside]), score, total, {place: taken}))
            start = stop
        tasks = []
        for i, ways in enumerate(found):
            if len(ways) != turn + 1 or not len(ways[0].edges):
                continue
            way = max(ways, key=lambda w: w.beside.max())
            place = int(way.beside.argmax())
            if way.beside[place] == -np.inf:
                continue
            low, high = lattices.edges_beside(int(way.edges[place]))
            chances = np.exp(lattices.log_prob[low:high].astype(np.float64))
            chances[np.array(way.taken.get(place, [way.edges[place]])) - low] = 0.0
            running = np.cumsum(chances)
            draw = float(uniform(mixed(base[i : i + 1] ^ np.uint64(0x5851F42D4C957F2D + turn)))[0]) * running[-1]
            edge = int(low + min(np.searchsorted(running, draw, side="right"), np.flatnonzero(chances)[-1]))
            tasks.append((i, int(way.word[place]), int(lattices.target[edge]), way, place, edge))
    return [(ways, max(float(w.beside.max()) if len(w.beside) else -math.inf for w in ways)) for ways in found]


_lattices: dict[str, Lattices] = {}


def _shared(digest: str, model, smoothing: float) -> Lattices:
    """The worker's lattices for a model, kept from task to task."""
    key = f"{digest}:{smoothing}"
    if key not in _lattices:
        _lattices.clear()
        _lattices[key] = Lattices(model.value, smoothing)
    return _lattices[key]


def sampled_rows(lattices: Lattices, keys: pa.Array, texts: list[str], seeds: list[int], k: int) -> pa.RecordBatch:
    """The samples of some texts, one row each."""
    index, number, ids, log_prob, score, inclusion, restored = ([] for _ in range(7))
    for i, (ways, left) in enumerate(sample(lattices, texts, seeds, k)):
        plain = texts[i].replace(SPACE, " ")
        for n, way in enumerate(ways):
            pieces = lattices.piece[way.edges]
            index.append(i)
            number.append(n)
            ids.append(pieces)
            log_prob.append(way.log_prob)
            score.append(way.score)
            inclusion.append(-math.expm1(-math.exp(min(way.log_prob - left, 700.0))))
            restored.append(lattices.decode(pieces.tolist()) == plain)
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
    columns = [keys.take(pa.array(index)), pa.array(number, pa.int32()), lists, *(pa.array(x, pa.float64()) for x in (log_prob, score, inclusion)), pa.array(restored)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "ids", "log_prob", "score", "inclusion", "restored"])


def sample_pieces(docs: DataFrame, model_file: str, k: int = 2, id_col: str = "doc_id", text_col: str = "text", seed: int = 0,
                  smoothing: float = 1.0) -> DataFrame:
    """Up to ``k`` distinct random segmentations of every row's text, one row each.

    The columns are ``doc_id`` and ``SAMPLES``: number from 0, piece ids, log
    probability, noisy score (falling with the number), the probability that a
    draw above the best score left includes this segmentation, and whether
    the pieces decode to the text.  Dividing a statistic by ``inclusion``
    makes its sum over the samples an unbiased estimate.

    A null or empty text has one segmentation, without pieces, and a text with
    fewer than ``k`` has all of them.  The character that stands for a space
    inside the model decodes to a space.  Rows with equal ids and texts get
    equal samples.  Other columns are ignored, whatever their names.
    """
    if k < 1:
        raise ValueError("at least one sample is needed")
    with open(model_file, "rb") as f:
        content = f.read()
    digest, sent = hashlib.sha256(content).hexdigest(), docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _shared(digest, sent, smoothing)
        for batch in batches:
            keys, column = batch.column(0), batch.column(1)
            start, size, texts = 0, 0, []
            for i in range(len(column)):
                texts.append(column[i].as_py())
                size += len(texts[-1])
                if size >= BATCH_CHARS or i == len(column) - 1:
                    part = keys.slice(start, i + 1 - start)
                    yield sampled_rows(lattices, part, texts, [xxh64_intdigest(f"{seed}:{key}") for key in part.to_pylist()], k)
                    start, size, texts = i + 1, 0, []

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, {SAMPLES}")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document under the 32,000-piece model in ``TOKENIZER_DIR``."""
    return sample_pieces(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
