"""Byte-pair encoding and decoding with a published vocabulary.

Tokens never cross white space, so texts are encoded word by word and the
tokens of frequent words are remembered.  A long stretch without white space
is encoded by tree concatenation: its halves are encoded on their own, in
parallel, until they are short, and joined again pairwise.  Around each join a
window of tokens is encoded anew and grows until its first token equals the
left side's and its last token the right side's.  The tokens are those of the
whole text.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import with_results
from quarry.sources.tables import table_path

PIECE = 1 << 10   # characters without white space that are encoded in one go
WINDOW = 32       # tokens on each side of a join; more than any special token's characters
REMEMBER = 1 << 18  # words whose tokens a task remembers; frequent ones come early
VOCABULARY = "word_bpe_49k.json"


class TreeEncoder:
    """Encodes and decodes texts exactly like the tokenizer whose JSON it is given."""

    def __init__(self, tokenizer_json: str, piece: int = PIECE, window: int = WINDOW):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.piece, self.window = piece, window
        self.known: dict[str, bytes] = {}
        self.stops: dict[str, bytes] = {}
        self.stops = {stop: self._encode_word(stop) for stop in ".,"}
        size = self.tokenizer.get_vocab_size()
        self.word_end = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        for special in self.tokenizer.get_added_tokens_decoder():
            self.word_end[special] = True

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        tokens = [*map(self.known.get, words)]
        if None in tokens:
            new = {w: self._encode_word(w) for w, t in zip(words, tokens) if t is None}
            if len(self.known) < REMEMBER:
                self.known.update((w, t) for w, t in new.items() if len(w) <= self.piece)
            tokens = [new[w] if t is None else t for w, t in zip(words, tokens)]
        return np.frombuffer(b"".join(tokens), "<u4")

    def _encode_word(self, word: str) -> bytes:
        if len(word) > self.piece:
            return self.encode_stretch(word).astype("<u4").tobytes()
        # Letters and a final stop are pieces of their own, if they are still letters in lower case: a capital may
        # turn into a letter and a mark, and marks go with the stop.  Plain letters need no more than the merges.
        end = self.stops.get(word[-1:], b"")
        core = word[:-1] if end else word
        if core.isalpha() and core.lower().isalpha():
            if core in self.known:
                return self.known[core] + end
            if core.isascii():
                return np.array([t.id for t in self.tokenizer.model.tokenize(core.lower())], "<u4").tobytes() + end
        return np.array(self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode_stretch(self, text: str) -> np.ndarray:
        """Tree concatenation of a text that is too long to encode in one go."""
        cuts = self._halves(text, 0, len(text))
        parts = self._encode([text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])], cuts)
        while len(parts) > 1:
            pairs = [self._join(text, *parts[i:i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[2 * len(pairs):]
        return parts[0][0]

    def _halves(self, text: str, a: int, b: int) -> list[int]:
        """Where the pieces begin; none begins with a combining mark, whose order depends on its neighbours."""
        if b - a <= self.piece:
            return [a]
        middle = (a + b) // 2
        for cut in (*range(middle, b), *range(middle - 1, a, -1)):
            if not unicodedata.combining(text[cut]):
                return self._halves(text, a, cut) + self._halves(text, cut, b)
        return [a]

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode(self, texts: list[str], begins: list[int]) -> list[tuple]:
        """``ids, starts, ends`` of each text's tokens, as positions in the whole text."""
        found = []
        for begin, tokens in zip(begins, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            spans = np.array(tokens.offsets, np.int64).reshape(-1, 2) + begin
            found.append((np.array(tokens.ids, np.int64), spans[:, 0], spans[:, 1]))
        return found

    def _join(self, text: str, left: tuple, right: tuple) -> tuple:
        size = self.window
        ends = np.flatnonzero(self.word_end[right[0]])
        while True:
            a = len(left[0]) - size
            b = np.searchsorted(ends, size)
            # The window ends with a word; at the outer end of a side there is nothing to agree with.
            b = int(ends[b]) if b < len(ends) else len(right[0]) - 1
            begin = int(left[1][a]) if a > 0 else int(left[1][0]) if len(left[0]) else None
            stop = int(right[2][b]) if len(right[0]) else None
            if begin is None or stop is None:
                whole = [side for side in (left, right) if len(side[0])]
                return whole[0] if whole else left
            middle, = self._encode([text[begin:stop]], [begin])
            same = lambda side, i, j: all(x[i] == y[j] for x, y in zip(side, middle))
            if len(middle[0]) and (a <= 0 or same(left, a, 0)) and (b == len(right[0]) - 1 or same(right, b, -1)):
                return tuple(np.concatenate([x[:max(0, a)], m, y[b + 1:]]) for x, m, y in zip(left, middle, right))
            size *= 2


def encode_texts(docs: DataFrame, tokenizer_json: str, decode: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` with ``ids`` and ``n_tokens``, and with ``decode`` the text ``decoded`` from the ids.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers, the
    form that training jobs map into memory.  Special tokens are neither added
    nor skipped.  Null and empty texts have no tokens.
    """
    def make():
        coder = TreeEncoder(tokenizer_json)

        def encode(text: bytes) -> tuple:
            ids = coder.encode(text.decode("utf-8", "surrogatepass"))
            row = ids.tobytes(), len(ids)
            return (*row, coder.decode(ids)) if decode else row
        return encode
    return with_results(docs, make, "ids binary, n_tokens long" + ", decoded string" * decode, keep=keep)


def read_tokenizer(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The JSON of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    coded = encode_texts(spark.read.parquet(table_path(root, "documents")), read_tokenizer(), decode=True, keep=["doc_id"])
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
