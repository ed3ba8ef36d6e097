"""Tell the language of texts from the pieces that their words can be cut into.

Every language has a probability for each piece of a fixed public vocabulary.  The
chance of a word is the sum over all ways to cut it into pieces, found by the
forward algorithm; the chance of a text is the product over its words.

The probabilities are learned by expectation maximisation: all cuts of the words of
some labelled texts count, each with its own chance.  Words are runs of letters (and
of all other characters beyond ASCII), lower-cased from A to Z, with a space in
front.  No piece crosses the end of a word or every 32nd byte of a very long one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import Words, text_slices
from lendwise.llm.rows import row_key
from lendwise.llm.toxicity import held_out

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TEXTS_PER_LANGUAGE = 1500
BYTES_PER_LANGUAGE = 2 << 20
"""About as many labelled texts, or bytes of them if that is less, are learned from."""
ROUNDS = 4
SHARED = 2000.0
"""Weight, in pieces, of what all languages have in common."""
LONGEST = 32
FLOOR = 1e-9
CELLS = 4_000_000

NO_LETTERS = np.array([*range(0x00, 0x61), *range(0x7B, 0x80)])
"""ASCII bytes other than lower-case letters; apply after lower-casing."""
SPACE, END = 0, 155
_SYMBOL = np.full(256, END, dtype=np.uint8)
_SYMBOL[0x20] = SPACE
_SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x41:0x5B] = np.arange(1, 27)
_SYMBOL[0x80:] = np.arange(27, 155)


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """The pieces in a rank file (a piece in base 64 and its rank on every line)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class Pieces:
    """The pieces that can occur in words, as a tree: `parent`, `symbol` and `is_piece` of
    each node.  Node 0 is the root.  Every single symbol is a piece."""

    def __init__(self, vocabulary: list[bytes]):
        children: dict[tuple[int, int], int] = {(0, s): s + 1 for s in range(END)}
        ends = set(range(1, END + 1))
        for piece in vocabulary:
            symbols = _SYMBOL[np.frombuffer(piece, dtype=np.uint8)].tolist()
            if piece and piece == piece.lower() and END not in symbols and SPACE not in symbols[1:]:
                node = 0
                for s in symbols:
                    node = children.setdefault((node, s), len(children) + 1)
                ends.add(node)
        self.parent, self.symbol = np.array(list(children), dtype=np.int32).T
        self.is_piece = np.zeros(len(children) + 1, dtype=bool)
        self.is_piece[list(ends)] = True

    def table(self) -> np.ndarray:
        """The node that follows each node on each symbol; -1 for none, and on `END`."""
        out = np.full((len(self.parent) + 1, END + 1), -1, dtype=np.int32)
        out[self.parent, self.symbol] = np.arange(1, len(self.parent) + 1)
        return out


class Lattice:
    """All pieces at all places of some words (rows of symbols, filled up with `END`)."""

    def __init__(self, words: np.ndarray, table: np.ndarray, is_piece: np.ndarray):
        self.n, self.width = words.shape
        self.length = (words != END).sum(axis=1)
        self.steps = []
        columns = np.ascontiguousarray(words.T)
        for start in range(self.width):
            rows = np.flatnonzero(columns[start] != END)
            node = np.zeros(len(rows), dtype=np.int32)
            for end in range(start, self.width):
                node = table[node, columns[end][rows]]
                live = node >= 0
                rows, node = rows[live], node[live]
                if not len(rows):
                    break
                whole = is_piece[node]
                self.steps.append((start, end + 1, rows[whole], node[whole]))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """[place, word, language]: chance of the word up to that place, over all cuts."""
        out = np.zeros((self.width + 1, self.n, chances.shape[1]))
        out[0] = 1
        for start, end, rows, node in self.steps:
            out[end][rows] += out[start][rows] * chances[node]
        return out

    def totals(self, chances: np.ndarray) -> np.ndarray:
        return self.forward(chances)[self.length, np.arange(self.n)]

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """[node, language]: how often each piece is used in words that occur `counts` times."""
        ahead = self.forward(chances)
        total = ahead[self.length, np.arange(self.n)]
        behind = np.zeros_like(ahead)
        behind[self.length, np.arange(self.n)] = counts / total
        out = np.zeros_like(chances)
        for start, end, rows, node in reversed(self.steps):
            rest = behind[end][rows] * chances[node]
            behind[start][rows] += rest
            used = ahead[start][rows] * rest
            for k in range(out.shape[1]):
                out[:, k] += np.bincount(node, used[:, k], minlength=len(out))
        return out


def word_chances(words: np.ndarray, table: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """[word, language]: chance of each word, worked out for so many words at a time that memory stays small."""
    some = max(CELLS // (words.shape[1] * chances.shape[1]), 1)
    parts = [Lattice(words[low : low + some], table, pieces.is_piece).totals(chances) for low in range(0, len(words), some)]
    return np.concatenate(parts) if parts else np.zeros((0, chances.shape[1]))


def word_rows(data: np.ndarray, text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts as rows of symbols, the row of each word, and
    where the words of each text begin and end."""
    words = Words(data, text_offsets, NO_LETTERS)
    parts = -(-(words.ends - words.starts) // LONGEST)
    first = np.repeat(np.cumsum(parts) - parts, parts)
    piece = np.arange(len(first)) - first
    starts = np.repeat(words.starts, parts) + LONGEST * piece
    ends = np.minimum(starts + LONGEST, np.repeat(words.ends, parts))
    offsets = np.append(0, np.cumsum(parts))[words.offsets]
    hashes = np.repeat(words.hashes, parts) + piece.astype(np.uint64)
    _, chosen, row = np.unique(hashes, return_index=True, return_inverse=True)
    starts, ends, piece = starts[chosen], ends[chosen], piece[chosen]
    width = int((ends - starts).max(initial=0))
    place = starts[:, None] + np.arange(width)
    symbols = np.full((len(starts), width + 1), END, dtype=np.uint8)
    symbols[:, 1:] = np.where(place < ends[:, None], _SYMBOL[data[np.minimum(place, len(data) - 1)]], END) if width else END
    symbols[:, 0] = SPACE
    later = piece > 0  # no space in front
    symbols[later, :-1] = symbols[later, 1:]
    symbols[later, -1] = END
    return symbols, row, offsets


def learn(texts: pa.Table, languages: list[str], pieces: Pieces, rounds: int = ROUNDS) -> np.ndarray:
    """[node, language]: chance of each piece, from texts (text, lang)."""
    table = pieces.table()
    found: dict[bytes, np.ndarray] = {}
    code = {lang: k for k, lang in enumerate(languages)}
    for batch in texts.to_batches():
        for part, data, at in text_slices(batch):
            symbols, row, offsets = word_rows(data, at)
            lang = np.repeat([code[x] for x in part.column(part.schema.get_field_index("lang")).to_pylist()], np.diff(offsets))
            counts = np.bincount(row * len(languages) + lang, minlength=len(symbols) * len(languages)).reshape(-1, len(languages))
            for word, count in zip(symbols, counts, strict=True):
                word = word[word != END].tobytes()
                found[word] = found[word] + count if word in found else count
    order = sorted(found)
    lattices = []
    for low in range(0, len(order), 20_000):
        some = order[low : low + 20_000]
        words = np.full((len(some), max(map(len, some))), END, dtype=np.uint8)
        for k, word in enumerate(some):
            words[k, : len(word)] = np.frombuffer(word, dtype=np.uint8)
        lattices.append((Lattice(words, table, pieces.is_piece), np.array([found[word] for word in some], dtype=np.float64)))
    chances = np.repeat((pieces.is_piece / pieces.is_piece.sum())[:, None], len(languages), axis=1)
    for _ in range(rounds):
        used = sum((lattice.expected(chances, counts) for lattice, counts in lattices), np.zeros_like(chances))
        common = used.sum(axis=1) + pieces.is_piece * 0.01
        common /= common.sum()
        chances = (used + SHARED * common[:, None]) / (used.sum(axis=0) + SHARED)
    return np.where(pieces.is_piece[:, None], np.maximum(chances, FLOOR), 0)


def labelled_texts(docs: DataFrame) -> DataFrame:
    """About `TEXTS_PER_LANGUAGE` texts and at most about `BYTES_PER_LANGUAGE` of each language
    of `docs` (doc_id, text, lang), chosen by a hash of the row: the same in every run."""
    size = F.octet_length("text")
    shares = docs.groupBy("lang").agg(F.least(
        F.lit(1.0), TEXTS_PER_LANGUAGE / F.count(F.lit(1)), BYTES_PER_LANGUAGE / F.greatest(F.sum(size), F.lit(1))).alias("share"))
    place = F.pmod(row_key(), F.lit(1 << 30)) / F.lit(1 << 30)
    # one row per language; a text too long to count as a sample is left out
    return (docs.filter(size <= BYTES_PER_LANGUAGE).join(F.broadcast(shares), "lang")
            .filter(place < F.col("share")).select("text", "lang"))


def identify_languages(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of `docs` (doc_id, text, lang).

    `vocabulary` is the path of a rank file; by default `VOCABULARY` in the folder that
    the environment variable TOKENIZER_DIR names.  Only labelled rows that `held_out`
    doesn't pick are learned from, up to `TEXTS_PER_LANGUAGE` and `BYTES_PER_LANGUAGE`;
    every text is scored whole, from its words alone.  score is the chance of lang_pred among
    the learned languages, all equally likely beforehand; of equal ones the first in
    code-point order counts.  A text that is null or has no letter is `und`, with score 0, as is
    every text if there is nothing to learn from.  Rows with a null id are learned
    from.  Repeated rows are each scored; other columns are ignored.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = docs.filter(~held_out() & F.col("lang").isNotNull() & has_letter).select("doc_id", "text", "lang")
    sample = labelled_texts(known).toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), has_letter.alias("has_letter"), "text")
    if not languages:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    pieces = Pieces(read_vocabulary(vocabulary))
    model = docs.sparkSession.sparkContext.broadcast((pieces, learn(sample, languages, pieces)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, chances = model.value
        table = pieces.table()
        for batch in batches:
            for part, data, at in text_slices(batch):
                symbols, row, offsets = word_rows(data, at)  # words that repeat are looked up once
                by_word = np.log(word_chances(symbols, table, pieces, chances))
                sums = np.zeros((len(row) + 1, len(languages)))
                np.cumsum(by_word[row], axis=0, out=sums[1:])
                total = sums[offsets[1:]] - sums[offsets[:-1]]
                best = total.argmax(axis=1)
                chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                lettered = part.column(2).to_numpy(zero_copy_only=False)
                names = np.where(lettered, np.array(languages, dtype=object)[best], "und")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(names, pa.string()), pa.array(np.where(lettered, chance, 0.0))],
                    ["doc_id", "held_out", "lang_pred", "score"])

    return rows.mapInArrow(score, "doc_id long, held_out boolean, lang_pred string, score double")
