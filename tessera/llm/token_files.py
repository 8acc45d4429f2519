"""Token ids of whole corpora in binary files, packed by Simple-8b into 64-bit words.

A file is a row of segments, and all its numbers are little-endian 64-bit words.
A segment holds whole documents: a head of eight words (see ``HEAD``), the
documents' ids, their lengths, the first word of each block of ids, the packed
words and the escaped values.  A zero word ends it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from tessera.llm.common import stored
from tessera.session import fresh_folder
from tessera.sources.tables import read_table

# A word is a selector in its lowest 4 bits, then so many values of so many bits.  Selector 0 is an escape:
# its 60 bits name one of the segment's escaped values, which may have up to 64 bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 256
HEAD = ("magic", "part", "first", "documents", "ids", "words", "escapes", "version")
MAGIC = int.from_bytes(b"TOKENIDS", "little")
SEGMENT_IDS, SEGMENTS_PER_FILE = 1 << 20, 8
CACHED_WORDS = 1_000_000


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed words, the first word of each block of ``BLOCK`` values (and the end), and the escaped values.

    All blocks advance together, word by word; each word takes as many values as
    fit.  A block's last word may have room for more values than are left.
    """
    values = np.asarray(values, np.uint64)
    blocks, room = -(-len(values) // BLOCK), int(COUNTS.max())
    padded = np.zeros((blocks, BLOCK + room), np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[:len(values)] = values
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    # The narrowest width that holds each value, as its place in WIDTHS from 1 on; 15 is wider than all.
    need = np.searchsorted(np.uint64(1) << WIDTHS[1:].astype(np.uint64), padded, side="right").astype(np.uint8) + np.uint8(1)
    widest, seen = need.copy(), 1  # over the next ``seen`` values
    choice = np.where(need[:, :BLOCK] > 14, 0, 14).astype(np.uint8)
    for selector in range(13, 0, -1):
        while seen < COUNTS[selector]:
            step = min(seen, int(COUNTS[selector]) - seen)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            seen += step
        choice[widest[:, :BLOCK] <= selector] = selector
    length = np.minimum(BLOCK, len(values) - np.arange(blocks) * BLOCK)
    at, block, starts, owners = np.zeros(blocks, np.int64), np.arange(blocks), [], []
    while len(block):
        starts.append(at)
        owners.append(block)
        at = at + COUNTS[choice[block, at]]
        going = at < length[block]
        at, block = at[going], block[going]
    starts, owners = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, owners))
    order = np.lexsort((starts, owners))
    starts, owners = starts[order], owners[order]
    selectors = choice[owners, starts]
    words, flat = selectors.astype(np.uint64), padded.ravel()
    first = owners * padded.shape[1] + starts
    escapes = flat[first[selectors == 0]]
    words[selectors == 0] |= np.arange(len(escapes), dtype=np.uint64) << np.uint64(4)
    for selector in range(1, 15):
        mine = np.flatnonzero(selectors == selector)
        for j in range(COUNTS[selector] if len(mine) else 0):
            words[mine] |= flat[first[mine] + j] << np.uint64(4 + j * WIDTHS[selector])
    return words, np.searchsorted(owners, np.arange(blocks + 1)).astype(np.uint64), escapes


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values of whole blocks, all words of a selector at once."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selectors])])
    offsets = offsets.astype(np.int64)
    block = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = before[:-1] - before[offsets[:-1]][block] + block * BLOCK
    ends = np.minimum((block + 1) * BLOCK, size)
    values, data = np.zeros(size, np.uint64), words >> np.uint64(4)
    mine = selectors == 0
    values[starts[mine]] = escapes[data[mine].astype(np.int64)]
    for selector in range(1, 15):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for j in range(COUNTS[selector] if len(mine) else 0):
            mine = mine[starts[mine] + j < ends[mine]]
            values[starts[mine] + j] = data[mine] >> np.uint64(j * WIDTHS[selector]) & mask
    return values


class Lists:
    """Lists of token ids, held in one row and taken by number."""

    def __init__(self) -> None:
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the lists with these numbers in a row, and how many each has."""
        starts = self.ends[at]
        sizes = self.ends[at + 1] - starts
        return self.ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


class Encoder:
    """Token ids of texts by a tokenizer of the tokenizers library.

    ``by_word`` is for tokenizers that drop white space and part letters from
    marks: no token then reaches over either, so each different word is encoded
    once, apart from the stops after it, and looked up from then on.  Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer), by_word
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.lists = Lists()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(coded))

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters, as one text, which is cut where tokens end words."""
        ids, _ = self._encode([" ".join(words)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode(words)

    def _parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words or stops, encoding new ones."""
        numbers = self.numbers
        new = [p for p in dict.fromkeys(parts) if p not in numbers]
        letters = [p for p in new if p.isalpha()]
        others = [p for p in new if not p.isalpha()]
        self.lists.add(*self._encode(others))
        for i in range(0, len(letters), 1000):
            self.lists.add(*self._encode_letters(letters[i:i + 1000]))
        numbers.update(zip(others + letters, range(len(numbers), len(numbers) + len(new))))
        return self.lists.take(np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        texts = texts.fill_null("")
        if not self.by_word:
            return self._encode(texts.to_pylist())
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(texts)
        found = split.flatten().dictionary_encode()
        parts = []
        for word in found.dictionary.to_pylist():
            core = word.rstrip(".,;:!?")
            if len(core) == len(word) or not core[-1:].lower().isalpha():
                core = word
            parts += core.lower() if core.isascii() else core, word[len(core):]
        ids, sizes = self._parts(parts)
        words = Lists()
        words.add(ids, sizes.reshape(-1, 2).sum(1))
        ids, sizes = words.take(found.indices.to_numpy())
        until = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(until[np.concatenate([[0], np.cumsum(split.value_lengths())])])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, by_word: bool) -> Encoder:
    """One for all tasks of a worker process, with the words that earlier tasks met."""
    return Encoder(tokenizer, by_word)


def _segment(part: int, first: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    words, offsets, escapes = pack(ids)
    head = [MAGIC, part, first, len(lengths), len(ids), len(words), len(escapes), 1]
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    columns = [np.array(head, np.uint64), doc_ids.fill_null(0).to_numpy().astype(np.int64), 2 * lengths.astype(np.int64) + known, offsets, words, escapes]
    return b"".join(c.astype(c.dtype.newbyteorder("<")).tobytes() for c in columns)


def _segments(data: bytes) -> Iterator[tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]]:
    """Head, document ids (with nulls as a mask), lengths and token ids of each segment in a file."""
    numbers, at = np.frombuffer(data, "<u8"), 0
    while at < len(numbers):
        head = dict(zip(HEAD, map(int, numbers[at:at + len(HEAD)])))
        if head["magic"] != MAGIC:
            raise ValueError(f"no segment of token ids at byte {8 * at}")
        cuts = np.cumsum([at + len(HEAD), head["documents"], head["documents"], -(-head["ids"] // BLOCK) + 1, head["words"], head["escapes"]])
        doc_ids, lengths, offsets, words, escapes = (numbers[a:b] for a, b in zip(cuts, cuts[1:]))
        yield (head, np.ma.array(doc_ids.view("<i8"), mask=lengths % 2 == 0), (lengths // 2).astype(np.int64),
               unpack(words, offsets, escapes, head["ids"]).astype(np.uint32))
        at = int(cuts[-1]) + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, by_word: bool = True) -> None:
    """Encode the whole text of every document, add ``end_id``, and write the ids in ascending order of ``doc_id``.

    A null text is empty.  A null ``doc_id`` comes first; documents of equal
    ``doc_id`` are ordered by a hash of their text.  Other columns are ignored.
    Executors write through Spark's own sink, so a lost task leaves no half file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(shared.value, by_word), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        waiting = 0

        def segment() -> pa.RecordBatch:
            doc_ids, lengths, ids = zip(*held)
            return pa.RecordBatch.from_arrays([pa.array([_segment(part, first, pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids))], pa.binary())], ["segment"])

        for whole in batches:
            for begin in range(0, len(whole), 2000):
                batch = whole.slice(begin, 2000)
                ids, lengths = encoder(batch["text"])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                held.append((batch["doc_id"], lengths + 1, ids))
                waiting += len(ids)
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    first, waiting, held = first + waiting, 0, []
        if held:
            yield segment()

    tie = F.xxhash64("text")
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(encode, "segment binary").select(F.col("segment").cast("string").alias("value"))
     .write.option("lineSep", "\0" * 8).option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(folder))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of each document in a folder of token files.

    ``start`` counts the ids of all documents before it; the checksum is that of
    its ids as little-endian 32-bit numbers.  ``with_ids=False`` leaves them out.
    """
    kept = "part long, doc_id long, first long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for head, doc_ids, lengths, ids in _segments(content.as_py()):
                    ends = np.cumsum(lengths)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    sums = [crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                    columns = [pa.array(np.full(len(lengths), head["part"])), pa.array(doc_ids.data, mask=doc_ids.mask), pa.array(head["first"] + ends - lengths),
                               pa.array(lengths), pa.array(sums, pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int64))))
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in kept.split(", ")])

    found = stored(spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, kept), "token-index")
    # One row for each task that wrote files.
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    return (found.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and tell from them where each document lies, its length and its checksum."""
    folder = fresh_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, folder, with_ids=False)
