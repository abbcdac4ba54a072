"""Quality rules on compressibility, beside counts of repeats and symbols.

Repetitive text compresses far better than prose and random text hardly at
all.  Every whole text, and every fixed-size chunk of it, is compressed with
zstandard; a text is rejected when its ratio leaves the band for its length,
or when more than a given share of its chunks leave the band for theirs.  A band
starts just above the ratio that random letters and digits of that length reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ludex.llm.common import read_table, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
_SPACES = b" \t\n\r\x0b\x0c"


_RANDOM_SIZES = (16, 32, 64, 96, 128, 192, 256, 384, 512, 768, 1024, 2048, 4096, 16384, 65536)


@lru_cache
def random_ratios(level: int) -> np.ndarray:
    """Highest ratio of random alphanumeric words at each of the lengths _RANDOM_SIZES.

    Short words compress best, since more of the text is spaces.
    """
    rng = np.random.default_rng(7)
    signs = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
    packer = zstandard.ZstdCompressor(level=level)

    def ratio(size: int) -> float:
        text = rng.choice(signs, size)
        text[np.cumsum(rng.integers(2, 8, size)).clip(max=size - 1)] = 32
        return size / len(packer.compress(text.tobytes()))

    return np.array([max(ratio(size) for _ in range(40 if size < 10_000 else 5)) for size in _RANDOM_SIZES])


@dataclass(frozen=True)
class CompressionBands:
    """Allowed original/compressed ratios: (bytes below which it applies, highest)."""

    bands: tuple[tuple[float, float], ...] = (
        (64, 2.0), (256, 3.0), (1024, 3.4), (4096, 3.8), (16384, 4.4), (65536, 5.0), (float("inf"), 5.5))
    #: The lowest ratio allowed, as a multiple of that of random text of the same length.
    above_random: float = 1.02
    chunk_bytes: int = 4096
    #: A text fails when more than this share of its chunks is out of band.
    bad_chunk_share: float = 0.5
    level: int = 3

    def inside(self, size: int, packed: int) -> bool:
        ratio = size / packed
        lowest = self.above_random * np.interp(np.log(size), np.log(_RANDOM_SIZES), random_ratios(self.level))
        return bool(lowest <= ratio <= next(high for below, high in self.bands if size < below))


SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, ratio double, bad_chunks long, kept boolean")


def _repeat_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(words), bool)
    at = np.concatenate((order[1:][same], order[:-1][same]))
    for k in range(REPEAT_WINDOW):
        repeated[at + k] = True
    return int(repeated.sum())


def _measure(text: str | None, rules: CompressionBands,
             packer: zstandard.ZstdCompressor) -> tuple:
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    seen: set[bytes] = set()
    dup_lines = 0
    for line in data.split(b"\n"):
        if line.strip():
            dup_lines += line in seen
            seen.add(line)
    repeat = _repeat_words(words)
    failed = n < 50 or 100 * repeat > 50 * n
    ratio, bad, kept = None, 0, False
    if data:
        packed = len(packer.compress(data))
        ratio = len(data) / packed
        chunks = [data[i:i + rules.chunk_bytes] for i in range(0, len(data), rules.chunk_bytes)]
        if len(chunks) > 1:
            bad = sum(not rules.inside(len(c), len(packer.compress(c))) for c in chunks)
        kept = (not failed and rules.inside(len(data), packed)
                and bad <= rules.bad_chunk_share * len(chunks))
    chars = len(text or "") - (len(data) - len(data.translate(None, _SPACES)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return n, chars, symbols, dup_lines, repeat, failed, ratio, bad, kept


def compression_verdicts(docs: DataFrame, rules: CompressionBands | None = None) -> DataFrame:
    """One row per document with its counts, compression ratio and verdict.

    ``kept`` is false for texts of under 50 words, texts more than half made
    of repeated 3-word windows, and texts outside the compression bands.  Null
    and empty texts have no words, a null ratio and are not kept.  Only doc_id
    and text are read; other columns are ignored.
    """
    rules = rules or CompressionBands()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=rules.level)
        types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.int64(), pa.bool_()]
        names = [f.split()[0] for f in SCHEMA.split(", ")]
        for batch in batches:
            if batch.num_rows:
                rows = zip(*(_measure(t.as_py(), rules, packer) for t in batch.column(1)),
                           strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()),
                     *(pa.array(c, t) for c, t in zip(rows, types, strict=True))], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def compression_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of all documents."""
    return compression_verdicts(read_table(spark, tables_dir, "documents")).drop(
        "ratio", "bad_chunks")
