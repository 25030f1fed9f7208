"""Encoding into the pieces of a SentencePiece BPE model by backtracking, and decoding.

Merging symbols pair by pair gives a text exactly one encoding, and a row of pieces is
that encoding if and only if every two neighbours stay apart when the text of the two is
merged alone. So the encoder never merges the whole text. It takes the longest piece at
each position, which an Aho-Corasick automaton finds for all positions in one pass, and
checks it against the piece before. Where no piece fits, it steps back and takes a
shorter one. As the encoding up to a position is unique, a position that has failed once
can never be a border; a bit field remembers these, which keeps the time linear.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: The character that stands for a space inside pieces.
SPACE = "▁"
REPLACEMENT = "�"
NEVER = float("-inf")
#: Bytes that are no part of a character, as Python's surrogateescape marks them.
STRAY_BYTES = re.compile("[\udc80-\udcff]")


class Model(NamedTuple):
    """What encoding and decoding need of a model file; a few MB at most."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    begin: int
    end: int
    surfaces: list[bytes]
    spaced: frozenset[int]  # pieces that begin with a space


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the characters of a short text: best score first, leftmost among equals."""
    parts = list(text)
    while len(parts) > 1:
        joined = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        best = max(joined)
        if best == NEVER:
            break
        at = joined.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def read_model(file: str) -> Model:
    """Read a model file. It must be a BPE model with byte fallback that leaves texts as they are.

    Pieces that merging never makes are left out.
    """
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=file)
    every = range(library.vocab_size())
    surfaces, scores, byte_ids = [], {}, [-1] * 256
    for i in every:
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surfaces.append(bytes([int(piece[3:5], 16)]))
        elif library.is_control(i):
            surfaces.append(b"")
        elif library.is_unknown(i):
            surfaces.append(library.decode([i]).encode())
        else:
            scores[piece] = library.get_score(i)
            surfaces.append(piece.replace(SPACE, " ").encode())
    sample = " ﬁ  Á "
    if min(byte_ids) < 0 or library.normalize(sample) != SPACE + sample.replace(" ", SPACE):
        raise ValueError(f"{file} is not a model with byte fallback and unchanged text")
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) or not set(piece) <= scores.keys() for piece in scores):
        raise ValueError(f"{file} has pieces that reach over a space or hold unknown characters")
    ids = {piece: library.piece_to_id(piece) for piece in scores if len(merged(piece, scores)) == 1}
    spaced = frozenset(i for piece, i in ids.items() if piece[0] == SPACE)
    return Model(ids, scores, byte_ids, library.bos_id(), library.eos_id(), surfaces, spaced)


def chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece can reach over the cut, so that chunks are short and repeat often.

    That is before a run of spaces, and after a run of those letters that inside pieces
    are only followed by such letters.
    """
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    letters = {c for piece in pieces for c in piece if c.isalpha()}
    while held := {a for a, b in pairs if a in letters and b not in letters}:
        letters -= held
    listed = "".join(sorted(letters))
    word, other = f"[{listed}]" if letters else "(?!)", f"[^{SPACE}{listed}]"
    return re.compile(f"{SPACE}+{other}*{word}*|{other}+{word}*|{word}+")


class Encoder:
    """Turns text into ids.

    It remembers up to twice ``cached`` chunks, those met last, and as many pairs of pieces.
    """

    def __init__(self, model: Model, cached: int = 250_000):
        import ahocorasick

        self.model, self.cached = model, cached
        self.found = ahocorasick.Automaton()
        for piece in model.ids:
            self.found.add_word(piece, len(piece))
        self.found.make_automaton()
        self.cut = chunk_pattern(model.ids)
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in model.ids), "")
                        for piece in model.ids}  # the longest piece that each begins with, itself left out
        self.apart: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay apart when their text is merged alone."""
        if len(self.apart) >= self.cached:
            self.apart.clear()
        self.apart[pair] = merged(pair[0] + pair[1], self.model.scores) == [*pair]
        return self.apart[pair]

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``. A character without a piece stands alone."""
        longest = [1] * len(text)
        for last, size in self.found.iter(text):  # of pieces with one start the longest comes last
            longest[last - size + 1] = size
        apart, shorter = self.apart, self.shorter
        failed = bytearray(len(text) // 8 + 1)
        taken: list[str] = []
        at, before = 0, ""
        piece = text[:longest[0]] if text else ""
        while at < len(text):
            border = at + len(piece)
            if not failed[border >> 3] >> (border & 7) & 1:
                known = apart.get(pair := (before, piece)) if before else True
                if known or known is None and self.fits(pair):
                    taken.append(before := piece)
                    at = border
                    piece = text[at:at + longest[at]] if at < len(text) else ""
                    continue
            piece = shorter.get(piece)
            while not piece:  # nothing fits here, so the encoding has no border here
                failed[at >> 3] |= 1 << (at & 7)
                last = taken.pop()
                at -= len(last)
                before = taken[-1] if taken else ""
                piece = shorter.get(last)
        return taken

    def chunk(self, chunk: str) -> bytes:
        """The ids of one chunk, as little-endian 32-bit integers."""
        packed = self.older.get(chunk)
        if packed is None:
            ids, byte_ids, found = self.model.ids, self.model.byte_ids, array("I")
            for piece in self.pieces(chunk):
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found.extend([byte_ids[b] for b in piece.encode()])
            packed = found.tobytes()
        if len(chunk) <= 64:
            if len(self.chunks) >= self.cached:
                self.older, self.chunks = self.chunks, {}
            self.chunks[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text between the begin and end ids, as little-endian 32-bit integers."""
        known, chunk = self.chunks.get, self.chunk
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        body = b"".join([known(c) or chunk(c) for c in self.cut.findall(marked)])
        return self.model.begin.to_bytes(4, "little") + body + self.model.end.to_bytes(4, "little")


def decode(ids: Sequence[int], model: Model) -> str:
    """The text of ``ids``: bytes become characters, stray ones a replacement character each,
    and the space put before the text is taken away."""
    surfaces = model.surfaces
    first = next((i for i in ids if surfaces[i]), None)
    data = b"".join(map(surfaces.__getitem__, ids))[first in model.spaced:]
    return STRAY_BYTES.sub(REPLACEMENT, data.decode("utf-8", "surrogateescape"))


def round_trip(docs: DataFrame, model_file: str, batch_chars: int = 4 << 20) -> DataFrame:
    """Encode every text and decode it again: ``doc_id``, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` are little-endian 32-bit integers in one binary value, the begin and end ids
    included; ``decoded`` is the text they stand for. A null text counts as empty and has
    these two ids. Each row is encoded for itself, so repeated rows repeat, an empty table
    gives an empty result, and other columns are ignored. The model is read here and sent
    to the tasks; ``batch_chars`` is the text that a task turns into one batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": tuple(read_model(model_file))})
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_tokens", "ids", "decoded"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker holds one copy of what is broadcast, so its later tasks find the encoder there.
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(Model(*shared.value["model"]))
        encoder = shared.value["encoder"]
        for batch in batches:
            start, chars, ids, texts = 0, 0, [], []
            for n, text in enumerate(batch.column("text"), 1):
                text = text.as_py() or ""
                ids.append(encoder.encode(text))
                texts.append(decode(array("I", ids[-1]), encoder.model))
                chars += len(text)
                if chars >= batch_chars or n == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, n - start), pa.array([len(x) // 4 for x in ids], pa.int64()),
                         pa.array(ids, pa.binary()), pa.array(texts, pa.string())], names)
                    start, chars, ids, texts = n, 0, [], []

    return docs.select("doc_id", "text").mapInArrow(
        coded, f"doc_id {id_type}, n_tokens bigint, ids binary, decoded string")
