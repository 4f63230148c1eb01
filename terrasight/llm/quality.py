"""Quality rules for documents: word statistics and compression bands.

Repetitive text compresses far better than prose, and random or encoded text
hardly at all. How well prose compresses depends on its length, so each length
has its own band of allowed ratios. Its lower limit lies just below the ratios of
prose and above those of base64, which reach 1.33; its upper one above those of
manuals and licences, which repeat their terms. Whole documents and fixed chunks
are both judged: a chunk shows repetition that a long document dilutes.

What is compressed has one byte for each letter of an alphabet, whichever it is, so
that one set of limits holds for Latin, Cyrillic and Devanagari alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight.llm.common import read

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEPARATORS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Allowed ratios of raw to compressed bytes.

    `whole`: (bytes from, lowest, highest) for documents of at least so many
    bytes; shorter ones than the first entry pass. `chunk`: the band of each
    full chunk of `chunk_bytes`; a shorter last one has the band of a document
    of its length. A document fails if its own ratio is outside its band, or if
    chunks outside theirs hold more than `max_chunk_share` of its bytes. Scripts
    with thousands of signs compress less; texts that are mostly written in one
    have the lower limit `many_signs_lowest` at every length.
    """

    whole: tuple[tuple[int, float, float], ...] = (
        (256, 1.34, 2.3),
        (512, 1.4, 2.5),
        (1_024, 1.6, 2.8),
        (2_048, 1.75, 3.4),
        (4_096, 1.9, 4.5),
        (16_384, 1.9, 5.0),
        (65_536, 1.9, 6.0),
    )
    chunk: tuple[float, float] = (1.65, 3.5)
    many_signs_lowest: float = 1.34
    chunk_bytes: int = 2_048
    max_chunk_share: float = 0.25
    level: int = 3


@dataclass(frozen=True)
class Limits:
    """Fewest words, and the highest percentage of words in repeated windows."""

    min_words: int = 50
    max_repeat_percent: int = 50


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen: set[tuple[str, str, str]] = set()
    again = {w for w in windows if w in seen or seen.add(w)}
    if not again:
        return 0
    count, covered = 0, 0
    for i, w in enumerate(windows):
        if w in again:
            count += i + 3 - max(covered, i)
            covered = i + 3
    return count


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    words = WORD.findall(text)
    seen: set[str] = set()
    repeated_lines = sum(1 for line in text.split("\n") if line.strip(SEPARATORS) and (line in seen or seen.add(line)))
    return (
        len(words),
        len(text) - sum(map(text.count, SEPARATORS)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines,
        repeated_words(words),
    )


FIRST_OF_MANY_SIGNS = 0x2E80  # Chinese, Japanese and Korean signs follow


def even_bytes(text: str) -> tuple[bytes, bool]:
    """`text` with one byte for each letter of an alphabet and UTF-8 for other
    signs, and whether most of its characters are signs of scripts with thousands."""
    if text.isascii():
        return text.encode(), False
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    if 2 * np.count_nonzero(points >= FIRST_OF_MANY_SIGNS) > len(points):
        return text.encode("utf-8", "replace"), True
    return np.where(points < 128, points, 128 | (points & 127)).astype(np.uint8).tobytes(), False


class CompressionJudge:
    """Compression ratios of a text and the verdict of the bands on them."""

    def __init__(self, bands: Bands):
        self.bands = bands
        self.compressor = zstandard.ZstdCompressor(level=bands.level, write_checksum=False, write_content_size=False)

    def ratio(self, data: bytes) -> float:
        return len(data) / len(self.compressor.compress(data))

    def fits(self, ratio: float, size: int, many_signs: bool = False) -> bool:
        """Whether a text of `size` bytes may have this ratio."""
        band = next(((low, high) for least, low, high in reversed(self.bands.whole) if size >= least), None)
        return band is None or (self.bands.many_signs_lowest if many_signs else band[0]) <= ratio <= band[1]

    def __call__(self, text: str) -> tuple[float | None, float | None, bool]:
        """Ratio of the whole text (null: empty), share of its bytes in chunks
        outside their band (null: no full chunk), and whether the text passes."""
        (data, many_signs), b = even_bytes(text), self.bands
        if not data:
            return None, None, True
        ratio = self.ratio(data)
        passes = self.fits(ratio, len(data), many_signs)
        if len(data) < b.chunk_bytes:
            return ratio, None, passes
        outside = 0
        for i in range(0, len(data), b.chunk_bytes):
            chunk = data[i : i + b.chunk_bytes]
            of_chunk = self.ratio(chunk)
            lowest = b.many_signs_lowest if many_signs else b.chunk[0]
            good = lowest <= of_chunk <= b.chunk[1] if len(chunk) == b.chunk_bytes else self.fits(of_chunk, len(chunk), many_signs)
            outside += 0 if good else len(chunk)
        share = outside / len(data)
        return ratio, share, passes and share <= b.max_chunk_share


STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, outside_share double"
)


def quality(text: Column | str, bands: Bands = Bands(), limits: Limits = Limits()) -> Column:
    """Word statistics, compression ratios and the verdict `kept` of each text,
    as a struct. Null and empty texts have no words and fail."""

    @F.pandas_udf(STATISTICS)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compression = CompressionJudge(bands)
        for batch in batches:
            rows = []
            for item in batch:
                item = item or ""
                numbers = word_statistics(item)
                n_words, n_repeat = numbers[0], numbers[4]
                failed = n_words < limits.min_words or 100 * n_repeat > limits.max_repeat_percent * n_words
                ratio, share, passes = compression(item)
                rows.append((*numbers, failed, passes and not failed, ratio, share))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in STATISTICS.split(", ")])

    return judge(text)


def keep_good(docs: DataFrame, bands: Bands = Bands(), limits: Limits = Limits()) -> DataFrame:
    """The rows of `docs` whose text passes the quality rules. Every row is
    judged on its own, in one pass without a shuffle."""
    return docs.where(quality("text", bands, limits)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression ratios and verdict of every document."""
    return read(spark, data_dir, "documents").select("doc_id", quality("text").alias("q")).select("doc_id", "q.*")
