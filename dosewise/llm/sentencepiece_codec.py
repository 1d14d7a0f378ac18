"""Encode texts into SentencePiece ids and back, with a Viterbi search that streams over the text.

The ids are the model's own. For a unigram model, the best segmentation is the
one with the highest sum of piece scores. A merge model (BPE) joins neighbouring
pieces in the order of their scores instead; there, a piece may follow another
only if the merges would leave the two apart, which one segmentation fulfils.

The search keeps scores only as far back as the longest piece reaches. As soon
as all paths that can still grow run through one boundary, everything before it
is final and its ids are committed, so a text of any length needs little
memory. Pieces hold a blank only in front, hence a blank after another
character always is such a boundary, and each word is searched once. The words
of a merge model are searched together, one character of all words at a time.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from dosewise.llm.text_arrays import hash_runs, mix, slices

MODEL_FILE = "piece_bpe_32k.model"
#: Words and pairs of pieces that a worker remembers, and the longest word that it remembers.
REMEMBERED, LONGEST = 200_000, 64
#: Words that are searched together, and the bits of a pair's place among the pairs that they looked at.
TOGETHER, PLACE_BITS = 1 << 14, 20
_MARK = "▁"
#: What stands for a text that is no piece: length, score and id.
_NO_PIECE = (0, -np.inf, -1)


class Merges(NamedTuple):
    """For each piece its rank among the merges and the two pieces it is made of, and the rank of each pair that can merge.

    Characters have the rank -1. Pieces that share their rank, or that are not made by merges of rising rank, have None.
    """

    made: list[tuple[int, int, int] | None]
    ranks: dict[int, int]


class Vocabulary(NamedTuple):
    """Pieces with blanks in place of the model's blank mark; ``fallback`` is the first byte's id.

    ``pieces`` finds all pieces in a text in one pass, each with its length, score and id. ``words`` has ids found earlier.
    ``apart`` has pairs of ids looked at earlier and whether merges leave them apart; it is None for a unigram model.
    ``by_size`` has hashes and ids of the pieces of each length, and ``pairs`` what ``apart`` has, for many pairs at once.
    ``merges`` tells how merges make the pieces.
    """

    pieces: Automaton
    texts: list[bytes]
    fallback: int | None
    unknown: int
    longest: int
    least: float
    words: dict[str, bytes]
    apart: dict[int, bool] | None
    by_size: dict[int, tuple[pa.Array, np.ndarray]]
    pairs: np.ndarray
    merges: Merges


def default_model() -> str:
    """Path of the model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read pieces and scores from a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces, texts, fallback = {}, [], None
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(piece[1:-1], 16)
            fallback = i if byte == 0 else fallback
            texts.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"" if model.is_control(i) else "⁇".encode())
        else:
            text = piece.replace(_MARK, " ")
            pieces[text] = (model.get_score(i), i)
            texts.append(text.encode())
    least = min((s for s, _ in pieces.values() if s > -1e8), default=0.0) - 10
    found = Automaton()
    for text, (score, i) in pieces.items():
        found.add_word(text, (len(text), score, i))
    found.make_automaton()
    # Merge models score their pieces by rank: 0, -1, -2 and so on.
    by_merges = all(score == int(score) for score, _ in pieces.values())
    by_size = {}
    for size in sorted({len(text) for text in pieces}, reverse=True):
        same = [text for text in pieces if len(text) == size]
        hashes = hash_runs(_characters("".join(same)), size)[::size]
        by_size[size] = pa.array(hashes), np.array([pieces[text][1] for text in same] + [-1], np.int32)
    return Vocabulary(
        found, texts, fallback, model.unk_id(), max(map(len, pieces), default=1), least, {}, {} if by_merges else None,
        by_size, np.full(1 << PLACE_BITS, np.iinfo(np.int64).min), _merges(pieces if by_merges else {}, len(texts)),
    )


def _characters(text: str) -> np.ndarray:
    """A hash for each character of ``text``."""
    return mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))


def merged(text: str, pieces: Automaton) -> list[str]:
    """``text`` after all merges: always the neighbours whose joined piece scores best, the leftmost of equal ones."""
    parts, get = list(text), pieces.get
    scores = [get(a + b, _NO_PIECE)[1] for a, b in zip(parts, parts[1:])]
    while scores and (best := max(scores)) > -np.inf:
        at = scores.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del scores[at]
        # Only the joined piece has new neighbours.
        for i in (at - 1, at):
            if 0 <= i < len(scores):
                scores[i] = get(parts[i] + parts[i + 1], _NO_PIECE)[1]
    return parts


def _merges(pieces: dict[str, tuple[float, int]], count: int) -> Merges:
    """How merges make each of ``pieces``, the best score first."""
    merges = Merges([None] * count, {})
    for text, (_, i) in pieces.items():
        if len(text) == 1:
            merges.made[i] = (-1, -1, -1)
    longer = sorted((-int(score), text, i) for text, (score, i) in pieces.items() if len(text) > 1)
    sharing = Counter(rank for rank, _, _ in longer)
    for rank, text, i in longer:
        cuts = [(text[:k], text[k:]) for k in range(1, len(text))]
        cuts = [(pieces[a][1], pieces[b][1]) for a, b in cuts if a in pieces and b in pieces]
        # Only better merges are known so far: they must leave the two parts to this one.
        made = next((cut for cut in cuts if _stay_apart(*cut, merges)), None)
        if made and sharing[rank] == 1:
            merges.made[i] = (rank, *made)
        merges.ranks.update((a * count + b, rank) for a, b in cuts)
    return merges


def _stay_apart(before: int, piece: int, merges: Merges) -> bool:
    """Whether merges never join two pieces across their border, looking from the last merge back to the first.

    False if it is not known how one of them is made.
    """
    made, ranks = merges
    if made[before] is None or made[piece] is None:
        return False
    # Pieces at the border, and the rank of the merge that ends their time there.
    end = np.inf
    while True:
        if ranks.get(before * len(made) + piece, end) < end:
            return False
        (rank, _, right), (next_rank, left, _) = made[before], made[piece]
        if rank > next_rank:
            before, end = right, rank
        elif next_rank >= 0:
            # Of equal merges the leftmost comes first, which is the one across the border.
            piece, end = left, next_rank + 1
        else:
            return True


def _may_follow(before: int, piece: int, vocabulary: Vocabulary) -> bool:
    """Whether merges make ``piece`` and leave it apart from the piece ``before`` it (-1: none, or no piece)."""
    if len(vocabulary.apart) >= REMEMBERED:
        vocabulary.apart.clear()
    made = vocabulary.merges.made
    if made[piece] and (before < 0 or made[before]):
        fits = before < 0 or _stay_apart(before, piece, vocabulary.merges)
    else:
        pair = [vocabulary.texts[i].decode() for i in (before, piece) if i >= 0]
        fits = merged("".join(pair), vocabulary.pieces) == pair
    vocabulary.apart[before * len(vocabulary.texts) + piece] = fits
    return fits


def _spelled(character: str, vocabulary: Vocabulary) -> list[int]:
    """Ids of a character without a piece: its UTF-8 bytes, or the unknown id if the model has no byte pieces."""
    if vocabulary.fallback is None:
        return [vocabulary.unknown]
    return [vocabulary.fallback + b for b in character.encode("utf-8", "surrogatepass")]


def segment(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of the model's segmentation of ``text``; equal sums take the longer last piece."""
    pieces, longest, least, apart = vocabulary.pieces, vocabulary.longest, vocabulary.least, vocabulary.apart
    # From the last committed boundary on: best sum, where the last piece began, and its id.
    base, best, back, last = 0, [0.0], [0], [-1]

    def path(frm: int, to: int) -> list[int]:
        ids = []
        while to > frm:
            begin = back[to - base]
            if last[to - base] >= 0:
                ids.append(last[to - base])
            else:
                ids.extend(reversed(_spelled(text[begin:to], vocabulary)))
            to = begin
        return ids[::-1]

    reached, known = 0, len(vocabulary.texts)
    # All pieces in the text, by their last character and the longest first; a mark stands for the end.
    for at, (size, score, piece) in chain(pieces.iter(text), [(len(text) - 1, (0, 0.0, -1))]):
        while reached <= at:
            if reached - base >= 4 * longest and reached % longest == 0:
                # Follow the open paths back until they meet.
                ends = set(range(reached - longest + 1, reached + 1))
                while len(ends) > 1:
                    furthest = max(ends)
                    ends.remove(furthest)
                    ends.add(back[furthest - base])
                met = ends.pop()
                if met > base:
                    yield from path(base, met)
                    best, back, last = best[met - base :], back[met - base :], last[met - base :]
                    base = met
            best.append(best[-1] + least)
            back.append(reached)
            last.append(-1)
            reached += 1
        if apart is not None:
            # One piece at most fits behind the pieces before it.
            if last[-1] < 0 <= piece:
                before = last[-1 - size]
                fits = apart.get(before * known + piece)
                if _may_follow(before, piece, vocabulary) if fits is None else fits:
                    back[-1], last[-1] = reached - size, piece
            continue
        total = best[-1 - size] + score
        if total > best[-1] or last[-1] < 0 <= piece:
            best[-1], back[-1], last[-1] = total, reached - size, piece
    yield from path(base, len(text))


def _may_follow_each(before: np.ndarray | int, pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """``_may_follow`` for many pairs. A pair's place holds twice its number, plus one if it fits, until another one takes it."""
    count = len(vocabulary.texts)
    pairs = np.int64(count) * before + pieces
    places = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACE_BITS)
    held = vocabulary.pairs[places]
    new = np.flatnonzero(held >> 1 != pairs)
    if len(new):
        fresh, which = np.unique(pairs[new], return_inverse=True)
        fit = [_may_follow(*divmod(pair, count), vocabulary) for pair in fresh.tolist()]
        held[new] = (2 * fresh + np.array(fit))[which]
        vocabulary.pairs[places[new]] = held[new]
    return held & 1 == 1


def _segment_together(words: list[str], vocabulary: Vocabulary) -> Iterator[bytes]:
    """Ids of each of ``words``, which come by falling length, as 32-bit numbers.

    This is the search of ``segment`` for a merge model, with the same steps for all words at once.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    text = "".join(words)
    characters = _characters(text)
    place = np.arange(len(characters)) - np.repeat(starts, sizes)
    # The piece of each length that ends at each character.
    found = {}
    for size, (hashes, ids) in vocabulary.by_size.items():
        within = int(sizes[sizes >= size].sum())
        if within:
            ends = np.flatnonzero(place[:within] >= size - 1)
            at = pc.index_in(pa.array(hash_runs(characters[:within], size)[ends - size + 1]), hashes)
            found[size] = np.full(within, -1, np.int32)
            found[size][ends] = ids[pc.fill_null(at, -1).to_numpy()]
    # The last piece of the words up to each character, and its length.
    last, back = np.full(len(characters), -1, np.int32), np.ones(len(characters), np.int64)
    for done in range(int(sizes[0])):
        ends = starts[: np.searchsorted(-sizes, -done)] + done
        for size, pieces in found.items():
            if size > done + 1:
                continue
            piece = pieces[ends]
            some = np.flatnonzero(piece >= 0)
            if len(some):
                before = last[ends[some] - size] if size <= done else -1
                some = some[_may_follow_each(before, piece[some], vocabulary)]
                last[ends[some]], back[ends[some]] = piece[some], size
                ends = np.delete(ends, some)
    # Follow the pieces back from the words' ends.
    taken, ends, begins = np.zeros(len(characters), bool), starts + sizes - 1, starts
    while len(ends):
        taken[ends] = True
        ends = ends - back[ends]
        ends, begins = ends[ends >= begins], begins[ends >= begins]
    # Characters without a piece are spelled.
    spelled = {i: _spelled(text[i], vocabulary) for i in np.flatnonzero(taken & (last < 0)).tolist()}
    counts = taken.astype(np.int64)
    counts[list(spelled)] = [len(ids) for ids in spelled.values()]
    ids = np.repeat(last, counts)
    ids[ids < 0] = list(chain.from_iterable(spelled.values()))
    data, begin = ids.tobytes(), 0
    for end in (4 * np.cumsum(np.add.reduceat(counts, starts))).tolist():
        yield data[begin:end]
        begin = end


def _word_ids(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each of ``words``, which all differ, with the blanks before it, as 32-bit numbers."""
    known = {word: vocabulary.words.get(word) for word in words}
    new = sorted((word for word, ids in known.items() if ids is None), key=len, reverse=True)
    short = [word for word in new if len(word) <= LONGEST]
    together = [] if vocabulary.apart is None else short
    for at in range(0, len(together), TOGETHER):
        part = together[at : at + TOGETHER]
        known.update(zip(part, _segment_together(part, vocabulary)))
    for word in new[: len(new) - len(together)]:
        known[word] = array("i", segment(word, vocabulary)).tobytes()
    if len(vocabulary.words) + len(short) > REMEMBERED:
        vocabulary.words.clear()
    vocabulary.words.update((word, known[word]) for word in short[:REMEMBERED])
    return list(known.values())


def _joined(parts: pa.Array) -> tuple[memoryview | bytes, np.ndarray]:
    """Bytes of all ``parts`` behind each other, and where each part begins, then the end."""
    _, ends, data = parts.buffers()
    ends = np.frombuffer(ends, np.int64)[parts.offset : parts.offset + len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
    return memoryview(data or b"")[ends[0] : ends[-1]], ends - ends[0]


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Lists of ids. Every different word is searched once; the rest is copying."""
    texts = texts.cast(pa.large_string())
    # The model puts a blank before a text that is not empty.
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    led = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
    data, bounds = _joined(pc.fill_null(led, ""))
    is_blank = np.frombuffer(data, np.uint8) == ord(" ")
    begins = is_blank.copy()
    begins[1:] &= ~is_blank[:-1]
    begins[bounds[:-1][bounds[:-1] < len(is_blank)]] = True
    starts = np.flatnonzero(begins)
    edges = pa.py_buffer(np.append(starts, len(is_blank)))
    words = pa.LargeStringArray.from_buffers(len(starts), edges, pa.py_buffer(data)).dictionary_encode()
    known = pa.array(_word_ids(words.dictionary.to_pylist(), vocabulary), pa.large_binary())
    ids, ends = _joined(known.take(words.indices))
    sizes = ends[np.searchsorted(starts, bounds)] // 4
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(ids, np.int32)), mask=texts.is_null())


def _schema(df: DataFrame, added: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [added])


def encode(docs: DataFrame, *keep: str, model_file: str | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` with ids, the piece ids of its text.

    A null text has null ids, an empty one none. Blanks, line ends and the
    blank mark itself survive a round trip. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(load_vocabulary(model_file or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = held.value
        for batch in batches:
            for at, texts in slices(batch["_text"]):
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([part[c] for c in keep] + [_encoded(texts, vocabulary)], names=[*keep, "ids"])

    read = docs.select(*keep, docs["text"].alias("_text"))
    return read.mapInArrow(run, _schema(read.drop("_text"), "ids array<int>"))


def decode(encoded: DataFrame, *keep: str, model_file: str | None = None) -> DataFrame:
    """``keep`` columns of ``encoded`` with text, put together from its ids; null ids give null.

    Ids outside the vocabulary and bytes that are no UTF-8 give replacement characters.
    """
    spark = encoded.sparkSession
    held = spark.sparkContext.broadcast(load_vocabulary(model_file or default_model()).texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The piece behind the last one stands for ids outside the vocabulary.
        known = pa.array([*held.value, b"\xff"], pa.large_binary())

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                numbers = part["_ids"].flatten().fill_null(-1).to_numpy()
                numbers = np.where((numbers < 0) | (numbers >= len(known)), len(known) - 1, numbers)
                # Each text is a stretch of the joined pieces.
                data, ends = _joined(known.take(pa.array(numbers)))
                texts, end = [], 0
                for size in part["_ids"].value_lengths().to_pylist():
                    begin, end = end, end + (size or 0)
                    joined = bytes(data[ends[begin] : ends[end]])
                    texts.append(None if size is None else joined.removeprefix(b" ").decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([part[c] for c in keep] + [pa.array(texts, pa.string())], names=[*keep, "text"])

    read = encoded.select(*keep, encoded["ids"].alias("_ids"))
    return read.mapInArrow(run, _schema(read.drop("_ids"), "text string"))
