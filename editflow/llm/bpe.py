"""Byte pair encoding as a streaming transducer, and decoding as a state machine.

Encoding a long run of text needs no more of it at a time than a window. Whether
two neighbouring tokens merge can depend on text to their right only through
merges of ever lower rank, so the merge list itself limits how far that reaches:
its sufficient lookahead. The encoder keeps that much text beyond the tokens it
emits, and a token that ends before it can no longer change. Memory is constant
for a text of any length.

Decoding feeds token ids to a machine that turns their bytes into text and holds
back bytes of a character that is not complete yet.

The vocabulary is a tokenizer file in the JSON format of the ``tokenizers`` library,
with a lower-casing normalizer and word ends. Its results equal that library's.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

TOKEN_BITS = 24
TOKEN_MASK = (1 << TOKEN_BITS) - 1
NO_MERGE = 1 << 62
#: Unicode white space, for character classes.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: What a word is cut into before merging: English endings, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^" + SPACE + r"\p{L}\p{N}]+")
#: Runs without Unicode white space.
CHUNKS = re.compile("[^" + SPACE + "]+")
#: Control characters that str.split takes for white space, though Unicode does not.
SEPARATOR_CONTROLS = re.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """How many symbols right of a boundary can decide whether a merge crosses it.

    ``merges`` holds (left, right, result) by rank and ``lengths`` the symbols of each
    token. A merge needs its right token complete, and that token may lose its last
    part to a merge of lower rank with what follows. So the reach of a merge is the
    length of its right token plus the longest reach of those merges.
    """
    made: dict[int, tuple[int, int]] = {}  # token: rank at which it is made, its right part
    ranks: dict[int, list[int]] = {}  # left token: ranks of its merges, ascending
    reaches: dict[int, list[int]] = {}  # beside them: the longest reach up to each
    longest = 1
    for rank, (left, right, result) in enumerate(merges):
        further, part, before = 0, right, rank
        while True:
            n = bisect_left(ranks.get(part, []), before)
            if n:
                further = max(further, reaches[part][n - 1])
            if part not in made:
                break
            before, part = min(before, made[part][0]), made[part][1]
        reach = lengths[right] + further
        longest = max(longest, reach)
        ranks.setdefault(left, []).append(rank)
        reaches.setdefault(left, []).append(max(reach, reaches[left][-1] if reaches.get(left) else 0))
        made.setdefault(result, (rank, right))
    return longest


class Encoder:
    """Turns text into token ids. ``cached`` bounds the number of words remembered."""

    def __init__(self, tokenizer: dict, cached: int = 200_000):
        model = tokenizer["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = [self.vocabulary[x] for x in letters]
        self.final = [self.vocabulary[x + suffix] for x in letters]
        merges = [(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b])
                  for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        # A merge is one number, so that the least one has the lowest rank.
        self.merges = {(a, b): rank << TOKEN_BITS | made for rank, (a, b, made) in reversed(list(enumerate(merges)))}
        self.lengths = {i: len(t.removesuffix(suffix) if suffix else t) for t, i in self.vocabulary.items()}
        self.lookahead = sufficient_lookahead(merges, self.lengths)
        self.window = self.lookahead + max(64, max(self.lengths.values()))
        self.special = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.cached = cached
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merged(self, tokens: list[int]) -> list[int]:
        """Apply the merges to a list of tokens, lowest rank first and leftmost among equals."""
        get, none = self.merges.get, NO_MERGE
        ahead = [get(pair, none) for pair in zip(tokens, tokens[1:])]  # the merge of each token with the next
        while ahead and (best := min(ahead)) != none:
            i = ahead.index(best)
            tokens[i:i + 2] = [made := best & TOKEN_MASK]
            del ahead[i]
            if i:
                ahead[i - 1] = get((tokens[i - 1], made), none)
            if i < len(ahead):
                ahead[i] = get((made, tokens[i + 1]), none)
        return tokens

    def piece(self, data: bytes) -> Iterator[int]:
        """Emit the tokens of one piece of a word as soon as they are stable."""
        at = 0
        while at < len(data):
            end = min(len(data), at + self.window)
            tokens = [self.inner[b] for b in data[at:end]]
            if end == len(data):
                tokens[-1] = self.final[data[-1]]
                yield from self.merged(tokens)
                return
            stable = end - self.lookahead
            for token in self.merged(tokens):
                if at + self.lengths[token] > stable:
                    break
                at += self.lengths[token]
                yield token

    def word(self, word: str) -> bytes:
        """The ids of a run without white space, as little-endian 32-bit integers."""
        return self.keep(self.words, word, b"".join(
            self.pieces.get(p) or self.keep(self.pieces, p, self.packed(p)) for p in PIECES.findall(word)))

    def packed(self, piece: str) -> bytes:
        return array("I", self.piece(piece.encode("utf-8", "surrogatepass"))).tobytes()

    def keep(self, cache: dict[str, bytes], key: str, ids: bytes) -> bytes:
        """Remember the ids of a short run, in a cache of bounded size."""
        if len(key) <= 64:
            if len(cache) >= self.cached:
                cache.clear()
            cache[key] = ids
        return ids

    def plain(self, text: str) -> bytes:
        """The ids of text without special tokens."""
        # Lower case letter by letter: a capital sigma has one small form wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = CHUNKS.findall(text) if SEPARATOR_CONTROLS.search(text) else text.split()
        known, word = self.words.get, self.word
        return b"".join([known(w) or word(w) for w in words])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers; special tokens are found as they stand."""
        if not self.specials:
            return self.plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if i % 2 else self.plain(part)
                        for i, part in enumerate(self.specials.split(text)) if part)


class Decoder:
    """An incremental machine from token ids to text.

    ``pieces`` holds the bytes of each token and ``between`` what stands between two. The
    state is whether a token came before, and the bytes of an unfinished character.
    """

    def __init__(self, pieces: dict[int, bytes], between: bytes = b""):
        self.pieces, self.between = pieces, between
        self.reset()

    def reset(self) -> None:
        self.started = False
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """The text that ``ids`` complete."""
        data = self.between.join(map(self.pieces.__getitem__, ids))
        if data and self.started:
            data = self.between + data
        self.started = self.started or bool(data)
        return self.text.decode(data, last)


def token_decoder(tokenizer: dict) -> Decoder:
    """The decoder of a tokenizer file that names none: its tokens as written, with spaces between."""
    pieces = {i: t.encode() for t, i in tokenizer["model"]["vocab"].items()}
    return Decoder(pieces | {t["id"]: t["content"].encode() for t in tokenizer.get("added_tokens", [])}, b" ")


def text_decoder(tokenizer: dict) -> Decoder:
    """Back to running text: the tokens' own bytes, and a space after each word end."""
    suffix = tokenizer["model"].get("end_of_word_suffix") or ""
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    pieces = {}
    for token, i in tokenizer["model"]["vocab"].items():
        ends = bool(suffix) and token.endswith(suffix)
        pieces[i] = bytes(byte[x] for x in (token.removesuffix(suffix) if ends else token)) + b" " * ends
    return Decoder(pieces | {t["id"]: t["content"].encode() + b" " for t in tokenizer.get("added_tokens", [])})


def round_trip(docs: DataFrame, tokenizer_file: str, batch_bytes: int = 4 << 20) -> DataFrame:
    """Encode every text and decode it again: ``doc_id``, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` are little-endian 32-bit integers in one binary value; ``decoded`` is what the
    library's own decoding of these ids gives. A null text counts as empty, and an empty
    text has no tokens. Every row is encoded for itself, so repeated rows repeat, and
    other columns are ignored. The vocabulary, a few MB whatever the corpus, is read
    here and sent to the tasks; ``batch_bytes`` is the text a task turns into one batch.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_tokens", "ids", "decoded"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = json.loads(content.value)
        encoder, decoder = Encoder(tokenizer), token_decoder(tokenizer)
        for batch in batches:
            start, size, ids, decoded = 0, 0, [], []
            for n, text in enumerate(batch.column("text"), 1):
                text = text.as_py() or ""
                ids.append(encoder.encode(text))
                decoder.reset()
                decoded.append(decoder.feed(array("I", ids[-1]), last=True))
                size += len(text)
                if size >= batch_bytes or n == batch.num_rows:
                    counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, len(ids)), counts,
                         pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names)
                    start, size, ids, decoded = n, 0, [], []

    return docs.select("doc_id", "text").mapInArrow(
        coded, f"doc_id {id_type}, n_tokens bigint, ids binary, decoded string")
