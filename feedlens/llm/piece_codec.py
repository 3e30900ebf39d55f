"""SentencePiece ids of texts, and texts of ids, by vectorised merge rounds.

A byte-pair model joins, again and again, the two neighbouring symbols whose joint piece has the
best score, the leftmost first. Here all distinct words of a batch are merged together in flat
arrays: each round finds every word's best pair, joins its occurrences and closes the gaps, until
no pair is left. Words are what no piece of the vocabulary can span, so each is merged on its own.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlens.llm.tables import read
from feedlens.llm.texts import ranges, with_text_columns
from feedlens.llm.words import text_bytes

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Symbols that one word may have before it is merged in overlapping parts; a multiple of 1 to 8 and of 16.
LONG = 1680


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as arrays. A symbol is a piece's id, or the number of pieces plus a code
    point for a character without a piece."""

    size: int
    of_character: np.ndarray  # symbol by code point
    neighbours: np.ndarray  # sorted keys of two code points that stand side by side in some piece
    pairs: np.ndarray  # sorted keys of two symbols that join
    joined: np.ndarray  # their piece
    rank: np.ndarray  # per piece, 0 for the best score
    restless: np.ndarray  # per piece, whether it can join further at a better rank than its own
    spaces: np.ndarray  # by length of a run of spaces and place in it: the piece that begins there, or -1
    first_byte: int  # id of byte 0, for characters without a piece
    data: np.ndarray  # decoded bytes of all pieces, end to end
    bounds: np.ndarray


@cache
def processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@cache
def vocabulary(path: str) -> Vocabulary:
    """The model at ``path``, loaded once per process.

    It must be a byte-pair model with byte fallback that leaves texts as they are but for a leading
    space, and whose runs of spaces join after everything else.
    """
    model = processor(path)
    size = model.vocab_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
    pieces = {text: i for i, text in enumerate(texts) if not special[i]}
    runs = {text: i for text, i in pieces.items() if not text.strip(SPACE)}
    scores = {i: model.get_score(i) for text, i in pieces.items() if len(text) > 1 and text not in runs}
    if (
        model.normalize(" ﬁ  A ") != f"{SPACE * 2}ﬁ{SPACE * 2}A{SPACE}"
        or not any(map(model.is_byte, range(size)))
        or any(map(model.is_unused, range(size)))
        or len(set(scores.values())) < len(scores)
        or max((model.get_score(i) for text, i in runs.items() if len(text) > 1), default=-np.inf) >= min(scores.values())
        or any(SPACE in text[1:] for text in pieces if text not in runs)
        or any(character not in pieces for text in pieces for character in text)
    ):
        raise ValueError(f"{path} is no byte-pair model of the supported kind")

    rank = np.full(size, NO_PAIR, np.int32)
    rank[sorted(scores, key=scores.get, reverse=True)] = np.arange(len(scores))
    restless, pairs, neighbours = np.zeros(size, bool), {}, set()
    for text, piece in pieces.items():
        if piece not in scores:
            continue
        neighbours.update((ord(a) << 32) | ord(b) for a, b in zip(text, text[1:]))
        for cut in range(1, len(text)):
            left, right = pieces.get(text[:cut]), pieces.get(text[cut:])
            if left is not None and right is not None:
                pairs[left * size + right] = piece
                for part in (left, right):
                    restless[part] |= rank[part] != NO_PAIR and rank[part] > rank[piece]
    of_character = np.arange(size, size + 0x110000, dtype=np.int32)
    for text, piece in pieces.items():
        if len(text) == 1:
            of_character[ord(text)] = piece
    of_character[ord(" ")] = pieces[SPACE]
    keys = np.array(sorted(pairs), np.int64)
    first_byte = next(i for i in range(size) if model.is_byte(i))
    data = [
        b"" if model.is_control(i) else bytes([i - first_byte]) if model.is_byte(i) else text.replace(SPACE, " ").encode()
        for i, text in enumerate(texts)
    ]
    return Vocabulary(
        size,
        of_character,
        np.array(sorted(neighbours), np.int64),
        keys,
        np.array([pairs[key] for key in keys.tolist()], np.int32),
        rank,
        restless,
        _space_runs({len(text): i for text, i in runs.items()}),
        first_byte,
        np.frombuffer(b"".join(data), np.uint8),
        np.concatenate([[0], np.cumsum([len(x) for x in data])]),
    )


def _space_runs(pieces: dict[int, int]) -> np.ndarray:
    """How runs of spaces up to the longest piece of them are joined, given the piece of each length."""
    table = np.full((max(pieces) + 1, max(pieces)), -1, np.int32)
    for total in range(1, len(table)):
        sizes, at = [1] * total, 0
        while at < len(sizes) - 1:
            if sizes[at] + sizes[at + 1] in pieces:
                sizes[at : at + 2], at = [sizes[at] + sizes[at + 1]], 0
            else:
                at += 1
        table[total, np.cumsum(sizes) - sizes] = [pieces[size] for size in sizes]
    return table


def _contains(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def merge(symbols: np.ndarray, starts: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the words that begin at ``starts``, and the position at which each begins.

    A round joins all occurrences of a word's best pair at once, where they overlap every other one
    from the left. If the new piece could at once join further at a better rank, the next occurrence
    must wait to see what is left, so only the first is joined.
    """
    place, word = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
    word[starts[1:]] = 1
    word = np.cumsum(word)
    done = np.full(len(symbols), -1, np.int32)

    def joint(left: np.ndarray) -> np.ndarray:
        """The piece that the symbols at ``left`` give with the next ones, or -1."""
        keys = symbols[left].astype(np.int64) * words.size + symbols[left + 1]
        at, there = _contains(words.pairs, keys)
        known = (symbols[left] < words.size) & (symbols[left + 1] < words.size) & (word[left] == word[left + 1])
        return np.where(there & known, words.joined[at], -1)

    piece = np.append(joint(np.arange(len(symbols) - 1)), -1) if len(symbols) else symbols
    while len(symbols):
        rank = np.where(piece < 0, NO_PAIR, words.rank[piece])
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(rank, first)
        sizes = np.diff(first, append=len(word))
        open_ = np.repeat(best != NO_PAIR, sizes)
        if not open_.all():
            done[place[~open_]] = symbols[~open_]
            symbols, place, word, piece, rank = (x[open_] for x in (symbols, place, word, piece, rank))
            best, sizes = best[best != NO_PAIR], sizes[best != NO_PAIR]
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == np.repeat(best, sizes))
        order = np.arange(len(hits))
        opens = np.diff(hits, prepend=-2) != 1
        chosen = (order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0
        chosen &= ~words.restless[piece[hits]] | (np.diff(word[hits], prepend=-1) != 0)
        hits = hits[chosen]
        symbols[hits] = piece[hits]
        kept = np.ones(len(symbols), bool)
        kept[hits + 1] = False
        symbols, place, word, piece = (x[kept] for x in (symbols, place, word, piece))
        hits -= np.arange(len(hits))
        touched = np.zeros(len(symbols) + 1, bool)
        touched[hits] = touched[hits - 1] = True
        changed = np.flatnonzero(touched[:-1])
        piece[changed] = -1
        changed = changed[changed < len(symbols) - 1]
        piece[changed] = joint(changed)
    place = np.flatnonzero(done >= 0)
    return done[place], place


def _merge_long(symbols: np.ndarray, words: Vocabulary, overlap: int = LONG // 4) -> tuple[np.ndarray, np.ndarray]:
    """The same for one long word, merged in parts that overlap.

    A sequence of pieces is the right one if each two neighbours are what their own text gives. So
    two parts fit together at any piece that both have in the same place.
    """
    begins = np.arange(0, max(len(symbols) - overlap, 1), LONG) if overlap < len(symbols) else np.zeros(1, np.int64)
    sizes = np.minimum(LONG + overlap, len(symbols) - begins)
    sizes[-1] = len(symbols) - begins[-1]
    starts = np.cumsum(sizes) - sizes
    pieces, place = merge(symbols[ranges(begins, sizes)], starts, words)
    cuts = np.searchsorted(place, np.append(starts, sizes.sum()))
    place += np.repeat(begins - starts, np.diff(cuts))
    parts, low = [], 0
    for this, (a, b) in enumerate(zip(cuts, cuts[1:])):
        high = b
        if this < len(begins) - 1:
            following = slice(b, cuts[this + 2])
            # The last piece of a part has no successor there, so its end is not compared.
            here, there = ((x[:-1] * (1 << 20) + np.diff(x)) for x in (place[a:b], place[following]))
            _, left, right = np.intersect1d(here, there, assume_unique=True, return_indices=True)
            fits = a + left >= max(low, a)
            if not fits.any():
                return _merge_long(symbols, words, 2 * overlap)
            high, following_low = a + left[fits][0], b + right[fits][0]
        parts.append(np.arange(max(low, a), high))
        low = following_low if this < len(begins) - 1 else 0
    chosen = np.concatenate(parts)
    return pieces[chosen], place[chosen]


def _word_pieces(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each of ``texts``, end to end, and where each text's ids begin."""
    data, bounds = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
    starts = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), bounds)
    opens = np.ones(len(codes), bool)
    opens[1:] = ~_contains(words.neighbours, (np.where(codes[:-1] == 32, ord(SPACE), codes[:-1]) << 32) | codes[1:])[1]
    opens[starts[:-1][np.diff(starts) > 0]] = True
    begins = np.flatnonzero(opens)
    symbols = words.of_character[codes]
    sizes = np.diff(begins, append=len(codes))
    short = sizes <= 2 * LONG
    where = ranges(begins[short], sizes[short])
    pieces, place = merge(symbols[where], np.cumsum(sizes[short]) - sizes[short], words)
    found = [(pieces, where[place])]
    for begin, size in zip(begins[~short], sizes[~short]):
        pieces, place = _merge_long(symbols[begin : begin + size], words)
        found.append((pieces, place + begin))
    pieces, place = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(place, kind="stable")
    return _fold_spaces(pieces[order], place[order], starts, words)


def _fold_spaces(
    pieces: np.ndarray, place: np.ndarray, starts: np.ndarray, words: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Join the spaces that are left, which only join each other and from the left: every run
    becomes as many of the longest piece as fit, and what its rest gives. Characters without a piece
    become the ids of their bytes."""
    longest = len(words.spaces) - 1
    space = pieces == words.spaces[1, 0]
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[np.searchsorted(place, starts[:-1][starts[:-1] < starts[-1]])] = True
    begins = np.flatnonzero(opens & space)
    if len(begins):
        run_of = np.cumsum(opens & space) - 1
        sizes = np.bincount(run_of[space], minlength=len(begins))
        spaces = np.flatnonzero(space)
        nth = spaces - begins[run_of[spaces]]
        left = sizes[run_of[spaces]] - nth // longest * longest
        pieces[spaces] = words.spaces[np.minimum(left, longest), nth % longest]
        pieces, place = pieces[pieces >= 0], place[pieces >= 0]
    unknown = np.flatnonzero(pieces >= words.size)
    if len(unknown):
        data = "".join(map(chr, pieces[unknown] - words.size)).encode()
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] = np.digitize(pieces[unknown] - words.size, [0, 0x80, 0x800, 0x10000])
        spelled = np.repeat(pieces >= words.size, counts)
        pieces, place = np.repeat(pieces, counts), np.repeat(place, counts)
        pieces[spelled] = np.frombuffer(data, np.uint8).astype(np.int32) + words.first_byte
    return pieces, np.searchsorted(place, starts)


def encode(texts: pa.Array, words: Vocabulary) -> pa.Array:
    """The ids of every text, as the sentencepiece library gives them. Null and empty texts have none."""
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
    none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
    data, bounds = text_bytes(texts)
    if not len(data):
        return pa.LargeListArray.from_arrays(np.zeros(len(texts) + 1, np.int64), pa.array([], pa.int32()))
    opens = data == 32
    opens[1:] &= data[:-1] != 32
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    begins = np.append(np.flatnonzero(opens), len(data))
    split = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), pa.py_buffer(data))
    distinct = split.dictionary_encode()
    pieces, first = _word_pieces(distinct.dictionary, words)
    which = distinct.indices.to_numpy()
    sizes = np.diff(first)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    ids = pieces[ranges(first[:-1][which], sizes)]
    return pa.LargeListArray.from_arrays(ends[np.searchsorted(begins, bounds)], pa.array(ids, pa.int32()))


def decode(ids: pa.Array, path: str) -> pa.Array:
    """The text that each list of ids spells, without the leading space that encoding adds.

    Lists with bytes that are no UTF-8 text are left to the library, which marks what it can't read.
    """
    words = vocabulary(path)
    ids = ids.cast(pa.large_list(pa.int32())).fill_null([])
    bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
    flat, bounds = flat[bounds[0] : bounds[-1]], bounds - bounds[0]
    sizes = np.diff(words.bounds)[flat]
    ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
    data = words.data[ranges(words.bounds[flat], sizes)]
    spaced = np.flatnonzero(np.diff(ends) > 0)
    spaced = spaced[data[ends[spaced]] == 32]
    kept = np.ones(len(data), bool)
    kept[ends[spaced]] = False
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data[kept])])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(processor(path).decode(ids.to_pylist()), pa.large_string())


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """All columns of ``documents``, with ``piece_ids`` of ``text`` and the ``decoded`` text.

    ``model`` is the path of a SentencePiece byte-pair model. Begin and end ids are not added. Null
    and empty texts have no ids and decode to an empty text; repeated rows and null ids are kept as
    they are; an empty table gives an empty result. Columns named like the two new ones are replaced.
    """

    def coded(texts: pa.Array) -> list[pa.Array]:
        ids = encode(texts, vocabulary(model))
        return [ids.cast(pa.list_(pa.int32())), decode(ids, model).cast(pa.string())]

    return with_text_columns(documents, coded, {"piece_ids": "array<int>", "decoded": "string"})


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and SHA-256 of the ids of every document, and SHA-256 of the text they decode to.

    The hashes let two runs or two encoders be compared without moving ids or texts.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), model)
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
