"""Byte-pair encoding by a deterministic automaton over tokens."""

from __future__ import annotations

import json
import unicodedata
import weakref
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Marks the end of a word inside the automaton; not a symbol of any vocabulary.
END = "\n"
#: Encodings of white-space-delimited pieces that a Python worker remembers at most, and four times as many as of words.
CACHED_PIECES = 600_000
#: Documents whose tokens a Python worker holds before it hands them on.
ROWS_AT_ONCE = 500


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordSplitter:
    """Normalizes texts and splits them into words of byte symbols, as the tokenizer file says."""

    def __init__(self, config: dict) -> None:
        steps = [n["type"] for n in config["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"unknown normalizer steps {steps}")
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.words = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.symbols = dict(enumerate(byte_symbols()))

    def encode(self, text: str, encode_word: Callable[[str], list[int]]) -> list[int]:
        """Token ids of a text, with the ids of each word from ``encode_word``.

        Strings of added tokens inside the text become their ids.
        """
        if text.isascii() and text.isprintable() and not self.specials.search(text):  # bytes stand for themselves
            return [i for word in self.words.findall(text.lower()) for i in encode_word(word)]
        ids, at = [], 0
        for special in [*self.specials.finditer(text), None]:
            part = text[at:special.start() if special else len(text)]
            # Character by character, so a final sigma is not treated specially.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(plain):
                ids += encode_word("".join(map(self.symbols.__getitem__, word.encode())))
            if special:
                ids.append(self.added[special.group()])
                at = special.end()
        return ids


class Positions(dict):
    """Positions of an automaton's reader by the arcs under way.

    They lead to one another in circles. Emptied with their table, they give
    back their memory at once instead of at some later garbage collection, so
    the next task of a Python worker does not find it taken.
    """

    def __del__(self) -> None:
        for position in self.values():
            position.clear()


class MergeAutomaton:
    """Accepts exactly the token sequences that the merges produce.

    States stand for what may follow a token, arcs are labelled with tokens.
    The start is one state with a loop for each single symbol. Each merge
    (u, v) -> uv then adds its gadget: uv gets an arc wherever u had one, and
    u now leads to a copy of its state that lacks the arc v. States that no
    token leads to any more are reused. A word has one accepted path, which
    spells its encoding.

    Words are read symbol by symbol. A *position* of the reader is the set of
    arcs that may be under way; its transitions are worked out when first
    taken and kept in tables, up to ``POSITIONS`` of them.
    """

    POSITIONS = 200_000

    def __init__(self, tokenizer_path: str) -> None:
        with open(tokenizer_path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or model["continuing_subword_prefix"]:
            raise ValueError("the automaton needs a BPE vocabulary with an end-of-word suffix")
        self.splitter = WordSplitter(config)
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self.labels = [""] * (1 + max([*vocab.values(), *self.splitter.added.values()]))
        for token, i in [*vocab.items(), *self.splitter.added.items()]:
            self.labels[i] = token
        self.arcs = {t.removesuffix(suffix) + END * t.endswith(suffix): i for t, i in vocab.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._compile([(vocab[u], vocab[v], vocab[u + v]) for u, v in merges], len(vocab))
        self.restart()

    def _compile(self, merges: list[tuple[int, int, int]], tokens: int) -> None:
        # A bit for each missing arc of a state; rows of states that never come to be take no memory.
        blocked = np.zeros((len(merges) + 1, tokens // 8 + 1), dtype=np.uint8)
        leads_to = np.zeros(tokens, dtype=np.int32)
        merged = {uv for _, _, uv in merges}
        users = [1 + tokens - len(merged)]  # the start itself counts, so it is never changed in place
        for u, v, uv in merges:
            state = leads_to[u]
            if blocked[state, v >> 3] >> (v & 7) & 1:
                continue  # an earlier merge always takes u or v
            known = len(users)
            blocked[:known, uv >> 3] |= ((blocked[:known, u >> 3] >> (u & 7)) & 1) << (uv & 7)
            leads_to[uv] = leads_to[v]
            users[leads_to[v]] += 1
            if users[state] > 1:
                users[state] -= 1
                users.append(1)
                blocked[known] = blocked[state]
                leads_to[u] = state = known
            blocked[state, v >> 3] |= 1 << (v & 7)
            if u == v:  # of three equal tokens the first two merge
                blocked[state, uv >> 3] |= 1 << (uv & 7)
        self.blocked, self.leads_to = blocked[: len(users)], leads_to

    def restart(self) -> None:
        """Forget the transitions worked out so far."""
        self.positions = Positions()
        self.first: dict = {None: (("", 0),)}

    # Made on first use: the process that only compiles and ships an automaton needs none of these.

    @cached_property
    def rows(self) -> list[memoryview]:
        return [row.data for row in self.blocked]

    @cached_property
    def encoder(self) -> TextEncoder:
        this = weakref.proxy(self)  # no circle, so both go when the last task drops the automaton
        return TextEncoder(self.splitter, lambda word: this.encode_word(word))

    @cached_property
    def targets(self) -> list[int]:
        return self.leads_to.tolist()

    @cached_property
    def prefixes(self) -> set[str]:
        return {t[:i] for t in self.arcs for i in range(1, len(t))}

    def __getstate__(self) -> dict:
        return {"splitter": self.splitter, "labels": self.labels, "arcs": self.arcs, "leads_to": self.leads_to,
                "shape": self.blocked.shape, "packed": zlib.compress(self.blocked, 1)}

    def __setstate__(self, state: dict) -> None:
        packed, shape = state.pop("packed"), state.pop("shape")
        self.__dict__.update(state)
        self.blocked = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(shape)
        self.restart()

    def _step(self, position: dict, symbol: str) -> tuple[dict, int, int]:
        """Transition of a position: the next one, and the arc that ends there with its length.

        A position holds (symbols read so far, state) of each arc under way.
        Exactly one arc ends at every place inside a word.
        """
        under_way, token, length = [], -1, 0
        for read, state in position[None]:
            read += symbol
            arc = self.arcs.get(read)
            if arc is not None and not self.rows[state][arc >> 3] >> (arc & 7) & 1:
                token, length = arc, len(read)
            if read in self.prefixes:
                under_way.append((read, state))
        if symbol != END:
            under_way.append(("", self.targets[token]))
        key = tuple(under_way)
        following = self.positions.get(key)
        if following is None:
            following = self.positions[key] = {None: key}
        if not length and symbol == END:
            raise ValueError(f"no path for a word that ends with {under_way or position[None]}")
        position[symbol] = step = (following, token, length)
        return step

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of byte symbols, in time linear in its length."""
        if len(self.positions) > self.POSITIONS:
            self.restart()
        position, ends = self.first, []
        for symbol in word + END:
            step = position.get(symbol) or self._step(position, symbol)
            position = step[0]
            ends.append(step)
        ids, at = [], len(ends)
        while at:
            _, token, length = ends[at - 1]
            ids.append(token)
            at -= length
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return self.splitter.encode(text, self.encode_word)

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the arcs in order, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


class Pieces(dict):
    """Ids of pieces by their text, worked out on first use."""

    def __init__(self, encode: Callable[[bytes], bytes], earlier: dict[bytes, bytes]) -> None:
        super().__init__()
        self.encode, self.earlier = encode, earlier

    def __missing__(self, piece: bytes) -> bytes:
        ids = self[piece] = self.earlier.get(piece) or self.encode(piece)
        return ids


class TextEncoder:
    """Encodes texts, remembering the ids of a bounded number of pieces and words.

    Pieces are delimited by ASCII white space, which no token crosses.
    ``encode_word`` gives the ids of a word of byte symbols. The pieces met since
    the last two times that half of the limit was reached are known. One encoder
    serves all tasks of a Python worker. ``kind`` is the array type code of an id.
    """

    def __init__(self, splitter: WordSplitter, encode_word: Callable[[str], list[int]],
                 limit: int = CACHED_PIECES, kind: str = "I") -> None:
        remembered = lru_cache(limit // 4)(encode_word)
        self.limit = limit
        self.known = Pieces(lambda piece: array(kind, splitter.encode(piece.decode(), remembered)).tobytes(), {})

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned integers; a null text has none."""
        if len(self.known) > self.limit // 2:
            self.known = Pieces(self.known.encode, dict(self.known))
        return b"".join(map(self.known.__getitem__, (text or "").encode("utf-8", "replace").split()))


def tokenized(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``docs`` with the tokens of their whole texts.

    Adds ``n_tokens``; ``ids``, the token ids as little-endian unsigned 32-bit
    integers; and ``decoded``, the text that the ids decode to. Null and empty
    texts have no tokens and decode to the empty text. Repeated rows stay, and
    so do all other columns, except any that bear one of the three names.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(MergeAutomaton(tokenizer_path))
    docs = docs.drop("n_tokens", "ids", "decoded")
    place = docs.columns.index("text")
    schema = StructType([*docs.schema.fields]).add("n_tokens", "long").add("ids", "binary").add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                coded = [machine.encoder.encode(text.as_py()) for text in part.column(place)]
                decoded = [machine.decode(np.frombuffer(ids, dtype="<u4").tolist()) for ids in coded]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([len(ids) // 4 for ids in coded], pa.int64()), pa.array(coded, pa.binary()),
                     pa.array(decoded, pa.string())], schema.names)

    return docs.mapInArrow(run, schema)


def with_digests(tokens: DataFrame) -> DataFrame:
    """Add ``ids_sha256`` and ``decoded_sha256`` to the rows of ``tokenized``."""
    return tokens.withColumns({f"{name}_sha256": F.sha2(name, 256) for name in ("ids", "decoded")})


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs``: digests of what ``tokenized`` gives."""
    return with_digests(tokenized(docs.select("doc_id", "text"), tokenizer_path)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
