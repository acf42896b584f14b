"""SentencePiece encoding by sampled segmentations, and lossless decoding.

All ways to cut a word into pieces form a lattice. Forward filtering adds up the
probability of all cuts of each beginning of the word; backward sampling then
draws the last piece, the one before it and so on, which gives a segmentation
with exactly its probability. The draws come from a hash of the row's key, the
word's place and the step, so any rerun cuts a row alike, however rows are
partitioned. No piece reaches over the start of a word, so words are filtered
one by one, and each distinct word of a batch only once.

Pieces may hold a blank only at their start. Characters without a piece become
byte pieces, so decoding gives back every text as it was.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.shingles import mixed
from tableshift.llm.tables import column, free_name, read_table

CHARS_AT_ONCE = 1 << 21
WORDS_AT_ONCE = 4096
LONGEST_WORD = 96  # longer words are cut there, which bounds the lattice
WIDTHS = (4, 8, 12, 16, 24, 48, LONGEST_WORD)
PER_CHAR = 5.0  # added to log probabilities per character, which keeps their sums in range
BASE = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = np.uint64(18)
BLANK, BREAK = 0x20, 0x0A
UNKNOWN = 1e-3  # weight of a character without a piece, which has no other way to be cut


@dataclass
class Vocabulary:
    """``keys``, ``ids`` and ``weights`` of the pieces and their beginnings, from 1 on.

    A beginning that is no piece itself has weight 0. ``slots`` finds an entry by its key's hash.
    """

    keys: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    slots: np.ndarray
    bytes_of: list[bytes]
    byte_ids: np.ndarray
    longest: int

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of the entry with each key, 0 for none."""
        found = self.slots[0][_slot(keys, 0)]
        left = np.flatnonzero(self.keys[found] != keys)
        found[left] = 0
        for turn, slots in enumerate(self.slots[1:], 1):
            at = slots[_slot(keys[left], turn)]
            found[left] = np.where(self.keys[at] == keys[left], at, found[left])
        return found


def _slot(keys: np.ndarray, turn: int) -> np.ndarray:
    return (keys * (BASE + np.uint64(2 * turn))) >> (np.uint64(64) - SLOT_BITS)


def _key(piece: str) -> int:
    key = 0
    for char in piece:
        key = (key * int(BASE) + ord(char) + 1) % (1 << 64)
    return key


def load_vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    A unigram model's scores are log probabilities. A BPE model's are ranks,
    whole numbers, and rank ``r`` counts as a probability in proportion to
    ``1 / r``. ``sharpness`` multiplies the log probabilities: above 1 likely
    segmentations become likelier still.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    ranked = bool((scores == np.round(scores)).all())
    bytes_of, byte_ids, normal = [b""] * size, np.zeros(256, np.int32), []
    for i in range(size):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            byte = int(piece[3:5], 16)
            bytes_of[i], byte_ids[byte] = bytes([byte]), i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            bytes_of[i] = piece.encode()
            if " " not in piece.lstrip(" ") and "\n" not in piece and len(piece) <= LONGEST_WORD:
                normal.append((piece, i))
    if not byte_ids.all():
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    known = {piece for piece, _ in normal}
    normal += [(x, 0) for x in sorted({p[:n] for p in known for n in range(1, len(p))} - known)]
    keys = np.array([0] + [_key(p) for p, _ in normal], np.uint64)
    ids = np.array([0] + [i for _, i in normal], np.int32)
    lengths = np.array([0] + [len(p) for p, _ in normal])
    logs = -np.log1p(np.maximum(0, -scores[ids])) if ranked else scores[ids]
    weights = np.exp(sharpness * logs + PER_CHAR * lengths)
    weights[ids == 0] = 0
    slots, left = [], np.arange(1, len(keys))
    while len(left):  # pieces that share a slot go to the next table
        table = np.zeros(1 << int(SLOT_BITS), np.int32)
        at = _slot(keys[left], len(slots))
        table[at] = left
        slots.append(table)
        left = left[table[at] != left]
    return Vocabulary(keys, ids, weights, np.array(slots), bytes_of, byte_ids, int(lengths.max()))


def _lattice(chars: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Filter words forward: one a row, code points plus 1, padded with zeros.

    Returns, for each end, word and length of the last piece, the cumulative
    weight of the lengths up to it, and that piece's index; -1 stands for
    a character without a piece.
    """
    words, width = chars.shape
    most = min(width, vocabulary.longest)
    weights = np.zeros((width + 1, words, most))
    pieces = np.zeros((width + 1, words, most), np.int32)
    flat, inside = chars.ravel(), (chars != 0).ravel()
    start = np.flatnonzero(inside)
    keys = np.zeros(len(start), np.uint64)
    for length in range(1, most + 1):
        keys = keys * BASE + flat[start + length - 1]
        found = vocabulary.find(keys)
        chance = vocabulary.weights[found]
        if length == 1:
            found = np.where(chance > 0, found, -1)
            chance = np.where(chance > 0, chance, UNKNOWN)
        piece = chance > 0
        word, first = np.divmod(start[piece], width)
        weights[first + length, word, length - 1] = chance[piece]
        pieces[first + length, word, length - 1] = found[piece]
        # Only beginnings of pieces go on, and only where the word does.
        more = np.flatnonzero((found != 0) & (start % width + length < width))
        more = more[inside[start[more] + length]]
        start, keys = start[more], keys[more]
    before = np.zeros((width + 1, words))
    before[0] = 1
    for end in range(1, width + 1):
        lengths = min(end, most)
        own = weights[end, :, :lengths]
        own *= before[end - lengths : end][::-1].T
        before[end] = own.sum(axis=1)
    return np.cumsum(weights, axis=2, out=weights), pieces


def _segment(chars: np.ndarray, starts: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Sample pieces for texts given as code points; ``starts`` has each text's start.

    Returns the piece indices, or the inverted code point where there is no piece, and how many each text has.
    """
    blank, line = chars == BLANK, chars == BREAK
    first = line.copy()
    first[1:] |= line[:-1] | (blank[1:] & ~blank[:-1])
    first[starts] = True
    begin = np.flatnonzero(first)
    length = np.diff(np.append(begin, len(chars)))
    if length.max() > LONGEST_WORD:
        parts = -(-length // LONGEST_WORD)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(begin, parts) + part * LONGEST_WORD
        length = np.diff(np.append(begin, len(chars)))
    text = np.searchsorted(starts, begin, side="right") - 1
    place = np.arange(len(begin)) - np.searchsorted(begin, starts)[text]
    draws = keys[text] + place.astype(np.uint64) * BASE

    taken: list[tuple[np.ndarray, int, np.ndarray]] = []
    count = np.zeros(len(begin), np.int64)
    narrower = 0
    for width in WIDTHS:
        words = np.flatnonzero((length > narrower) & (length <= width))
        narrower = width
        for some in np.array_split(words, len(words) * width // (1 << 23) + 1):
            at = begin[some, None] + np.arange(width)
            table = np.where(np.arange(width) < length[some, None], chars[at.clip(max=len(chars) - 1)] + np.uint64(1), np.uint64(0))
            # Each distinct word once; equal hashes of 64 bits stand for equal words.
            hashed = np.zeros(len(some), np.uint64)
            for letter in table.T:
                hashed = hashed * BASE + letter
            _, where, same = np.unique(mixed(hashed), return_index=True, return_inverse=True)
            for low in range(0, len(where), WORDS_AT_ONCE):
                own = np.flatnonzero((same >= low) & (same < low + WORDS_AT_ONCE)) if len(where) > WORDS_AT_ONCE else np.arange(len(some))
                chances, pieces = _lattice(table[where[low : low + WORDS_AT_ONCE]], vocabulary)
                word, row, end = some[own], same[own] - low, length[some[own]]
                step = 0
                while len(word):
                    drawn = (mixed(draws[word] + np.uint64(step)) >> np.uint64(11)) / float(1 << 53)
                    options = chances[end, row]
                    choice = (options <= (drawn * options[:, -1])[:, None]).sum(axis=1)
                    piece = pieces[end, row, choice]
                    unknown = piece < 0
                    piece[unknown] = ~chars[begin[word[unknown]] + end[unknown] - 1].astype(np.int32)
                    taken.append((word, step, piece))
                    count[word] += 1
                    end = end - choice - 1
                    more = end > 0
                    word, row, end, step = word[more], row[more], end[more], step + 1
    after = np.cumsum(count)
    out = np.zeros(int(after[-1]), np.int32)
    for word, step, piece in taken:  # drawn from the last piece to the first
        out[after[word] - 1 - step] = piece
    return out, np.bincount(text, weights=count, minlength=len(starts)).astype(np.int64)


def _with_bytes(pieces: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids from piece indices, characters without a piece as the ids of their bytes."""
    unknown = np.flatnonzero(pieces < 0)
    ids = vocabulary.ids[pieces.clip(min=0)]
    if not len(unknown):
        return ids, counts
    encoded = [chr(~x).encode() for x in pieces[unknown].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[unknown] = [len(x) for x in encoded]
    ends = np.cumsum(sizes)
    out = np.repeat(ids, sizes)
    places = np.repeat(ends[unknown] - sizes[unknown], sizes[unknown])
    places += np.arange(len(places)) - np.repeat(np.cumsum(sizes[unknown]) - sizes[unknown], sizes[unknown])
    out[places] = vocabulary.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    text_ends = np.cumsum(counts)
    return out, np.diff(np.concatenate([[0], ends])[np.concatenate([[0], text_ends])])


def encode(texts: list[str | None], keys: np.ndarray, vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Piece ids of each text, a few texts at a time. A blank goes before every text that is not empty."""
    done = 0
    while done < len(texts):
        end, size = done, 0
        while end < len(texts) and (end == done or size + len(texts[end] or "") < CHARS_AT_ONCE):
            size += len(texts[end] or "")
            end += 1
        part = [f" {text}" if text else "" for text in texts[done:end]]
        lengths = np.array([len(text) for text in part])
        full = np.flatnonzero(lengths)
        counts = np.zeros(len(part), np.int64)
        ids = np.empty(0, np.int32)
        if len(full):
            chars = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).astype(np.uint64)
            starts = (np.cumsum(lengths) - lengths)[full]
            found = _segment(chars, starts, keys[done:end][full], vocabulary)
            ids, counts[full] = _with_bytes(*found, vocabulary)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        known = pa.array([text is not None for text in texts[done:end]])
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(ids)).cast(pa.list_(pa.int32()))
        yield pa.compute.if_else(known, lists, pa.scalar(None, lists.type))
        done = end


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that ``ids`` came from."""
    return b"".join([vocabulary.bytes_of[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def encode_column(text: Column, key: Column, vocabulary: Vocabulary) -> Column:
    """The piece ids of ``text``; ``key`` seeds the segmentation.

    Rows that repeat a key one after another are each cut in a way of their own, so
    the copies of a document that a mix repeats show a model different pieces.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
        seeds = keys.to_numpy(zero_copy_only=False).view(np.uint64)
        place = np.arange(len(seeds), dtype=np.uint64)
        starts = np.maximum.accumulate(np.where(np.append(True, seeds[1:] != seeds[:-1])[: len(seeds)], place, np.uint64(0)))
        seeds = seeds ^ mixed(place - starts)  # the first of a run keeps its seed
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encode(texts.to_pylist(), seeds, vocabulary)])

    return pieces(text, key)


def decode_column(ids: Column, vocabulary: Vocabulary) -> Column:
    """The texts that arrays of piece ids came from; NULL stays NULL."""

    @F.arrow_udf(T.StringType())
    def text(lists: pa.Array) -> pa.Array:
        return pa.array([decode(x.values.to_numpy(), vocabulary) if x.is_valid else None for x in lists], pa.string())

    return text(ids)


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that the environment names in ``TOKENIZER_DIR``."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None,
    sharpness: float = 1.0, seed: int = 0,
) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of its text, and ``n_pieces`` added.

    The segmentation is drawn by ``seed`` and the row's id. Rows that repeat an id
    right after each other are cut differently, others alike. A NULL text has NULL pieces, an empty one
    none; both count 0. A name that ``docs`` already has gets an underscore
    appended. The model's file is read once, where the job is planned.
    """
    vocabulary = load_vocabulary(model_file or tokenizer_file(), sharpness)
    pieces, count = free_name(docs, "pieces"), free_name(docs, "n_pieces")
    key = F.xxhash64(column(docs, id_col), F.lit(seed))
    return docs.withColumn(pieces, encode_column(column(docs, text_col), key, vocabulary)).withColumn(
        count, F.coalesce(F.size(F.col(pieces)), F.lit(0)).cast("long")
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled pieces of all ``documents``, and whether decoding them gives back the text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    vocabulary = load_vocabulary(tokenizer_file())
    encoded = encode_documents(docs)
    same = decode_column(F.col("pieces"), vocabulary).eqNullSafe(F.col("text"))
    return encoded.select("doc_id", "n_pieces", "pieces", same.alias("lossless"))
