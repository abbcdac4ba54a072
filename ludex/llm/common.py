"""Shared pieces: reading tables, saved intermediates, rolling word hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ludex.session import new_run_dir

#: Odd multiplier of the rolling hash; its inverse modulo 2**64 exists because it is odd.
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The copy cuts the lineage and survives lost executors, so that several
    later steps can read it without repeating the work that made it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_table(digits: bool) -> bytes:
    """A table for ``bytes.translate`` after which ``split()`` gives the words of UTF-8 text.

    Words are runs of letters, non-ASCII characters and, if wanted, digits; A-Z become lower case.
    """
    kept = [c >= 128 or chr(c).isalpha() or (digits and chr(c).isdigit()) for c in range(256)]
    return bytes(ord(chr(c).lower()) if c < 128 and kept[c] else c if kept[c] else 32 for c in range(256))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, equal for equal runs.

    Prefix sums of a polynomial modulo 2**64 give every window in constant time.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    up, down = _power_tables(n + 1)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], dtype=np.uint64, out=prefix[1:])
    return (prefix[width:] - prefix[:n - width + 1]) * down[:n - width + 1]
