"""Byte-pair encoding and decoding of documents as streams.

Encoding is a transducer with bounded lookahead.  Whether a token of a
byte-pair encoding stands depends on the text to its right only through merges
that would have claimed its last piece earlier, and every such merge must come
earlier in the merge list than the one it disturbs.  The longest chain of these
disturbances, computed from the merge list, is the *sufficient lookahead*: a
token followed by that many more bytes can never change and is emitted at
once, so only a window of the text is ever being encoded.  Decoding is the
reverse machine: token bytes go through an incremental UTF-8 decoder that holds
at most one unfinished character.

Text is cut where white space follows a visible character; no token crosses
such a place and nothing before it looks past it.  Short pieces repeat often
and are remembered in a table of bounded size.

Defined cases: a null text is empty and has no tokens; the special token's own
text becomes that token, as the tokenizer file prescribes.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.batches import small_text_batches

PIECE = re.compile(r"\s*\S+|\s+")
CUT = re.compile(r"(?<=\S)(?=\s)")
# The pretokens of byte-level tokenizers, for text below U+0250; other text goes through the tokenizer's own splitter.
LATIN_END = "\u0250"
_LETTER, _NUMBER, _SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_PRETOKEN = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
BLOCK = 1 << 16          # characters taken from a text at a time
REMEMBERED = 100_000     # pieces whose tokens a task keeps at hand
LONG_PIECE = 64          # longer pieces are not remembered
ROWS_BYTES = 1 << 23     # size of a returned batch


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after a token's end that settle whether the token stands.

    Merges are in order of priority, with one character per byte.  ``claim[t]``
    is the reach of the merges so far that can take ``t`` from its left
    neighbour's side; ``inner[t]`` the reach of those that can take the last
    part of ``t`` before ``t`` is formed.
    """
    claim: dict[str, int] = {}
    inner: dict[str, int] = {}
    for left, right in merges:
        reach = len(right) + max(claim.get(right, 0), inner.get(right, 0))
        whole = left + right
        inner[whole] = max(inner.get(whole, 0), claim.get(right, 0), inner.get(right, 0))
        claim[left] = max(claim.get(left, 0), reach)
    return max([1, *claim.values(), *inner.values()])


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the tokenizer's file.

    The format writes a visible Latin-1 byte as itself and the others, in order, from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenTexts:
    """Decoder for one tokenizer file: one flat array with the bytes of all tokens, and where each starts."""

    def __init__(self, definition: str):
        parsed, byte_of = json.loads(definition), byte_symbols()
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"].encode() for token in parsed.get("added_tokens") or ()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.token_sizes = np.array([len(t) for t in ordered], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def decode(self, blocks: Iterator[bytes]) -> Iterator[str]:
        """Text of a stream of token ids, block by block."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in blocks:
            ids = np.frombuffer(block, "<u4")
            sizes = self.token_sizes[ids]
            ends = np.cumsum(sizes)
            at = np.repeat(self.token_starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
            yield decoder.decode(self.token_bytes[at].tobytes())
        yield decoder.decode(b"", final=True)


class TokenStream:
    """Encoder and decoder for one tokenizer file (byte-level BPE in the ``tokenizers`` JSON format)."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = json.loads(definition)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.pretokens = tokenizer.pre_tokenizer.pre_tokenize_str
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + 2 * max(map(len, model["vocab"]))
        self.special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.symbol_of = {b: c for c, b in byte_symbols().items()}
        self.packed = [i.to_bytes(4, "little") for i in range(1 + max(*model["vocab"].values(), *self.special.values(), 0))]
        self.decode = TokenTexts(definition).decode

    def _transduce(self, symbols: str) -> bytes:
        """Token ids of one pretoken, emitted as soon as the lookahead settles them."""
        settled, start = [], 0
        while len(symbols) - start > self.window:
            limit = start + self.window - self.lookahead
            for token in self.model.tokenize(symbols[start:start + self.window]):
                if start + len(token.value) > limit:
                    break
                start += len(token.value)
                settled.append(self.packed[token.id])
        rest = self.model.tokenize(symbols[start:] if start else symbols)
        return b"".join([*settled, *[self.packed[token.id] for token in rest]])

    def _encode_pretokens(self, text: str) -> bytes:
        if max(text) >= LATIN_END:
            return b"".join([self._transduce(symbols) for symbols, _ in self.pretokens(text)])
        parts = LATIN_PRETOKEN.findall(text)
        if len(parts) == 1:
            return self._transduce(text.encode().decode("latin-1").translate(self.symbol_of))
        return b"".join([self.known.get(part) or self._encode_pretokens(part) for part in parts])

    def _encode_piece(self, piece: str) -> bytes:
        if not (self.special_text and self.special_text.search(piece)):
            return self._encode_pretokens(piece)
        return b"".join([self.packed[self.special[part]] if part in self.special else self._encode_pretokens(part)
                         for part in self.special_text.split(piece) if part])

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids of ``text`` as little-endian 32-bit integers, block by block."""
        start = 0
        while start < len(text):
            cut = CUT.search(text, start + BLOCK) if len(text) - start > BLOCK else None
            end = cut.start() if cut else len(text)
            pieces = PIECE.findall(text, start, end)
            known = self.known
            for piece in set(pieces).difference(known):
                known[piece] = self._encode_piece(piece)
            yield b"".join([known[piece] for piece in pieces])
            if end - start > BLOCK + LONG_PIECE:  # holds a long piece, perhaps
                self.known = known = {p: ids for p, ids in known.items() if len(p) <= LONG_PIECE}
            if len(known) > REMEMBERED:
                self.known = {}
            start = end


@functools.lru_cache(maxsize=2)
def token_stream(definition: str) -> TokenStream:
    """The coder for a tokenizer definition; a worker process builds it once."""
    return TokenStream(definition)


def read_definition(tokenizer_path: str) -> str:
    """Text of a tokenizer file, read where the job starts and sent along with it."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def _by_size(batches: Iterator[pa.RecordBatch], row, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply ``row(doc_id, text) -> (values, bytes)`` and return batches of bounded size."""
    rows, held = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            values, size = row(doc_id.as_py(), text.as_py() or "")
            rows.append(values)
            held += size + 200
            if held > ROWS_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                 schema=schema)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every document; ``ids`` is an array of token ids."""
    definition = read_definition(tokenizer_path)
    small_text_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches):
        stream = token_stream(definition)

        def row(doc_id, text):
            ids = np.frombuffer(b"".join(stream.encode(text)), "<u4").astype(np.int32)
            return (doc_id, len(ids), ids), ids.nbytes

        return _by_size(batches, row, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                                                 ("ids", pa.list_(pa.int32()))]))

    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text that the token ids of every row stand for; null ids give empty text."""
    texts_of = TokenTexts(read_definition(tokenizer_path))      # small, and all that a decoding worker needs
    rows = tokens.select(*[F.col(f"`{c}`") for c in tokens.columns if c not in (ids_col, text_col)],
                         F.col(ids_col).cast("array<int>"))

    def decode(batches):
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts, held = [], 0
            for i in range(len(batch)):
                row = flat[ends[i]:ends[i + 1]]
                blocks = (row[at:at + BLOCK].astype("<u4").tobytes() for at in range(0, len(row), BLOCK))
                texts.append("".join(texts_of.decode(blocks)))
                held += row.nbytes + len(texts[-1])
                if held > ROWS_BYTES or i + 1 == len(batch):
                    part = batch.slice(i + 1 - len(texts), len(texts))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                     names=[*batch.schema.names, text_col])
                    texts, held = [], 0

    return rows.mapInArrow(decode, rows.withColumn(text_col, F.lit("")).schema)


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its token count and SHA-256 digests of its ids and of the text they decode to."""
    coded = decode_documents(encode_documents(docs, tokenizer_path, id_col, text_col), tokenizer_path)

    def digest(batches):
        for batch in batches:
            ids, texts = batch.column(2), batch.column(3)
            flat, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                 pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (coded.select("doc_id", "n_tokens", "ids", "text")
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def token_round_trip_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token round trip of all documents with the 50k byte-level vocabulary in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
