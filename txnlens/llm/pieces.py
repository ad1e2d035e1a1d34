"""SentencePiece encoding and decoding of whole texts with a BPE model.

Texts are cut into words that no piece can cross, each different word is encoded once per batch,
and all words of a batch are merged together in vectorised rounds over flat symbol arrays.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from txnlens.llm.batches import flat_text, pieces

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
PIECE = sentencepiece_model_pb2.ModelProto.SentencePiece
#: Texts of one round of merging; more share more words.
BATCH_BYTES = 6 << 20
#: Ids that are decoded together, a little more if a text has more.
BATCH_IDS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as arrays.

    Symbols are numbered like the pieces; characters that only occur inside longer pieces follow
    them, then all other characters by code point.
    """
    symbols: dict[str, int]
    n_symbols: int
    byte_ids: np.ndarray
    #: Pairs of symbols, as left * n_symbols + right in order, whose joined text is a piece.
    pairs: np.ndarray
    joined: np.ndarray
    #: Rank of each symbol as a merge result; the lowest merges first.
    ranks: np.ndarray
    #: Symbols that can merge further at their own rank or before it.
    eager: np.ndarray
    #: Decoded bytes of each id, end to end, and where each starts.
    texts: np.ndarray
    text_starts: np.ndarray
    spaced: np.ndarray
    #: Whether no piece has a space behind another character, so that words can be encoded apart.
    splits: bool
    #: Pairs of characters that stand side by side in some piece, numbered like ``pairs``.
    neighbours: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback and no text normalisation."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    spec = model.normalizer_spec
    if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces):
        raise ValueError(f"{model_file}: only BPE models with byte fallback, a leading space and no normalisation")
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == PIECE.NORMAL}
    symbols = dict(normal)
    for char in sorted({c for piece in normal for c in piece} - set(normal)):
        symbols[char] = len(model.pieces) + len(symbols) - len(normal)
    size = len(model.pieces) + len(symbols) - len(normal)
    scores = np.full(size, np.inf)
    for piece, i in normal.items():
        scores[i] = -model.pieces[i].score
    ranks = np.unique(scores, return_inverse=True)[1].astype(np.int32)
    table = sorted((symbols[p[:k]] * size + symbols[p[k:]], i) for p, i in normal.items() for k in range(1, len(p))
                   if p[:k] in symbols and p[k:] in symbols)
    pairs, joined = np.array(table, np.int64).reshape(-1, 2).T.copy()
    eager = np.zeros(size, bool)
    for side in (pairs // size, pairs % size):
        eager[side[ranks[joined] <= ranks[side]]] = True
    byte_ids, texts = np.zeros(256, np.int64), []
    for i, p in enumerate(model.pieces):
        if p.type == PIECE.BYTE:
            byte_ids[int(p.piece, 16) if p.piece.startswith("0x") else int(p.piece[1:-1], 16)] = i
            texts.append(bytes([int(p.piece[1:-1], 16)]))
        else:
            texts.append({PIECE.CONTROL: b"", PIECE.UNKNOWN: " ⁇ ".encode()}.get(p.type, p.piece.replace(SPACE, " ").encode()))
    return Vocabulary(symbols, size, byte_ids, pairs, joined, ranks, eager, np.frombuffer(b"".join(texts), np.uint8),
                      np.cumsum([0, *map(len, texts)]), np.array([p.piece.startswith(SPACE) for p in model.pieces]),
                      not any(SPACE in p.lstrip(SPACE) for p in normal),
                      np.unique([symbols[a] * size + symbols[b] for p in normal for a, b in zip(p, p[1:])]))


def _joined_ranks(symbols: np.ndarray, at: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For the pairs that begin at the positions ``at``: the piece each makes, and its rank or NEVER."""
    left, right = symbols[at].astype(np.int64), symbols[at + 1]
    key = left * vocabulary.n_symbols + right
    found = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
    known = (vocabulary.pairs[found] == key) & (left < vocabulary.n_symbols) & (right < vocabulary.n_symbols)
    piece = vocabulary.joined[found]
    return piece, np.where(known, vocabulary.ranks[piece], NEVER)


def merge_rounds(symbols: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words until no pair is left; both arrays are flat, by word.

    Each round finds the lowest pair rank of every word and merges all its pairs of that rank from
    the left at once. Where the result could merge again before its siblings, only the leftmost
    pair merges. Words without a pair leave the arrays. Returns the final symbols and their words.
    """
    done: list[tuple[np.ndarray, np.ndarray]] = []
    piece, rank = np.zeros(len(symbols), np.int32), np.full(len(symbols), NEVER, np.int32)
    inner = np.flatnonzero(word[:-1] == word[1:])
    piece[inner], rank[inner] = _joined_ranks(symbols, inner, vocabulary)
    while len(symbols):
        start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        length = np.diff(np.append(start, len(word)))
        lowest = np.minimum.reduceat(rank, start)
        if (lowest == NEVER).any():
            is_open = np.repeat(lowest != NEVER, length)
            done.append((symbols[~is_open], word[~is_open]))
            symbols, word, piece, rank = symbols[is_open], word[is_open], piece[is_open], rank[is_open]
            lowest, length = lowest[lowest != NEVER], length[lowest != NEVER]
            if not len(symbols):
                break
        pick = np.flatnonzero(rank == np.repeat(lowest, length))
        first = np.append(True, word[pick[1:]] != word[pick[:-1]])
        run = np.append(True, pick[1:] != pick[:-1] + 1) | first
        place = np.arange(len(pick)) - np.maximum.accumulate(np.where(run, np.arange(len(pick)), 0))
        groups = np.flatnonzero(first)
        one_only = np.repeat(np.maximum.reduceat(vocabulary.eager[piece[pick]], groups), np.diff(np.append(groups, len(pick))))
        pick = pick[np.where(one_only, first, place % 2 == 0)]
        symbols[pick] = piece[pick]
        keep = np.ones(len(symbols), bool)
        keep[pick + 1] = False
        rank[pick] = rank[pick + 1]  # stays NEVER at the end of a word
        symbols, word, piece, rank = symbols[keep], word[keep], piece[keep], rank[keep]
        pick = pick - np.arange(len(pick))
        changed = np.zeros(len(word) + 1, bool)
        changed[pick] = changed[pick - 1] = True
        near = np.flatnonzero(changed[:len(word) - 1])
        near = near[word[near] == word[near + 1]]
        piece[near], rank[near] = _joined_ranks(symbols, near, vocabulary)
    if not done:
        return symbols, word
    final, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return final[order], word[order]


def _cut_apart(symbols: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Number the parts of words between which no merge can happen, since no piece has their two characters side by side.

    Parts merge at the same time, so a long text without spaces takes as few rounds as its longest part.
    """
    left, right = symbols[:-1].astype(np.int64), symbols[1:]
    key = left * vocabulary.n_symbols + right
    found = np.minimum(np.searchsorted(vocabulary.neighbours, key), len(vocabulary.neighbours) - 1)
    joins = (vocabulary.neighbours[found] == key) & (left < vocabulary.n_symbols) & (right < vocabulary.n_symbols) & (word[1:] == word[:-1])
    return np.cumsum(np.append(False, ~joins)[:len(word)], dtype=np.int32)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, flat, and how many each has."""
    data, offsets = flat_text(words)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(before))
    known = {**vocabulary.symbols, " ": vocabulary.symbols[SPACE]}
    symbol_of = np.zeros(0x110000, np.int32)
    for c in np.flatnonzero(np.bincount(chars)).tolist():
        symbol_of[c] = known.get(chr(c), vocabulary.n_symbols + c)
    part = _cut_apart(symbol_of[chars], word, vocabulary)
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    symbols, part = merge_rounds(symbol_of[chars], part, vocabulary)
    word = word[first][part]
    odd = symbols >= len(vocabulary.spaced)
    if odd.any():
        extra = {i: c for c, i in vocabulary.symbols.items() if i >= len(vocabulary.spaced)}
        spelled = [vocabulary.byte_ids[list((extra.get(s) or chr(s - vocabulary.n_symbols)).encode())] for s in symbols[odd].tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[odd] = [len(s) for s in spelled]
        symbols, word, odd = (np.repeat(x, counts) for x in (symbols, word, odd))
        symbols[odd] = np.concatenate(spelled)
    return symbols, np.bincount(word, minlength=len(words))


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, end to end."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _words(column: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and how many each text has.

    A word begins at a run of spaces and, if line ends are in no piece, at a run of those and
    behind it.
    """
    text = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), SPACE, " ")
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    text = pc.if_else(pc.equal(text, nothing), nothing, pc.binary_join_element_wise(space, text, nothing))
    data, offsets = flat_text(text)
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    if vocabulary.splits:
        space = data == 32
        begins[1:-1] |= space[1:] & ~space[:-1]
        if "\n" not in vocabulary.symbols:
            line_end = data == 10
            begins[1:-1] |= line_end[1:] != line_end[:-1]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    return words, counts


def encode_texts(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Ids of each text; null and empty texts have none."""
    words, n_words = _words(column, vocabulary)
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy()
    ids, n_ids = _encode_words(coded.dictionary, vocabulary)
    flat = _gather(ids, (np.cumsum(n_ids) - n_ids)[code], n_ids[code])
    per_word = np.concatenate([[0], np.cumsum(n_ids[code])])
    offsets = per_word[np.concatenate([[0], np.cumsum(n_words)])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-by-one", _one_by_one)


def decode_ids(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Text of each list of ids, without the leading space that encoding adds; null counts as empty.

    Bytes that make no character become one replacement character each.
    """
    column = column.fill_null([]) if column.null_count else column
    ids, offsets = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
    lengths = np.diff(vocabulary.text_starts)[ids]
    starts = vocabulary.text_starts[:-1][ids]
    first = offsets[:-1][np.diff(offsets) > 0]
    first = first[vocabulary.spaced[ids[first]]]
    starts[first] += 1
    lengths[first] -= 1
    flat = _gather(vocabulary.texts, starts, lengths).tobytes()
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
    return pa.array([flat[a:b].decode("utf-8", "one-by-one") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def encode(text: str, vocabulary: Vocabulary) -> Column:
    """Ids of a text column, as an array."""
    def run(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([encode_texts(piece, vocabulary) for piece in pieces(column, BATCH_BYTES)])
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: str, vocabulary: Vocabulary) -> Column:
    """Text of a column of id arrays."""
    def run(column: pa.Array) -> pa.Array:
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, BATCH_IDS))).tolist()
        return pa.concat_arrays([decode_ids(column.slice(a, b - a), vocabulary) for a, b in zip([0, *cuts], [*cuts, len(column)])])
    return F.arrow_udf(run, "string")(ids)


def tokenize(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, ``ids`` and ``decoded``, the text that the ids give back.

    Null and empty texts have no ids and decode to an empty text. Repeated rows give one result
    each; other columns of ``docs`` are not read.
    """
    vocabulary = load_vocabulary(model_file)
    encoded = docs.select("doc_id", encode("text", vocabulary).alias("ids"))
    return encoded.select("doc_id", "ids", decode("ids", vocabulary).alias("decoded"))
