"""Document fingerprints from improbable byte windows, kept in a chain of Bloom filters.

Windows of bytes are ranked by Shannon entropy: in running text most windows repeat
their letters, so the more even a window's bytes are, the rarer it is. The rarest window of each
neighbourhood is a feature. An edit changes only the features near it, so texts with common
passages have common features, and their filters common bits. All texts have the same windows, whatever
their length, so a part of a text is near to the whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelworks.llm.byte_windows import local_minima, window_hashes

#: Bytes of a window, and windows of a neighbourhood.
WINDOW = 12
NEIGHBOURHOOD = 16
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
BYTES_AT_ONCE = 65_536

#: For windows of up to 64 bytes.
_COUNTS = np.arange(1, 65, dtype=np.float64)
#: By how much c*log2(c) grows when a byte's count in the window reaches c, in units of 2**-16.
_GROWTH = np.concatenate(([0], np.rint(65536 * np.diff(np.concatenate(([0.0], _COUNTS * np.log2(_COUNTS))))))).astype(np.int64)


def evenness(data: np.ndarray, window: int) -> np.ndarray:
    """Per window the sum of c*log2(c) over its byte counts c: the smaller, the higher its entropy.

    From one window to the next, only the counts of the leaving and the entering byte change. Both
    come from comparing the text with itself at every shorter distance.
    """
    entering, leaving = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for distance in range(1, window):
        same = (data[:-distance] == data[distance:]).view(np.uint8)
        entering[distance:] += same
        leaving[:-distance] += same
    gained, lost = np.cumsum(_GROWTH[entering]), np.cumsum(_GROWTH[leaving[:len(data) - window]])
    gained = gained[window - 1:]
    gained[1:] -= lost
    return gained


def features(texts: list[bytes]) -> list[np.ndarray]:
    """Per text the hashes of its rarest windows, in the order in which they first stand there.

    The texts are laid end to end, so that short ones share the array operations; windows that reach over an end
    are left out. A text shorter than a window is one feature, an empty one has none.
    """
    padded = [t.ljust(WINDOW, b"\0") if t else b"" for t in texts]
    codes = np.frombuffer(b"".join(padded), np.uint8)
    if not len(codes):
        return [np.empty(0, np.uint64) for _ in texts]
    hashes = window_hashes(codes, WINDOW)
    rank = (evenness(codes, WINDOW).astype(np.uint64) << np.uint64(38)) | (hashes >> np.uint64(26))
    found, start = [], 0
    for text in padded:
        stop = max(start, start + len(text) - WINDOW + 1)
        rarest = hashes[start:stop][local_minima(rank[start:stop], NEIGHBOURHOOD)]
        found.append(np.array(list(dict.fromkeys(rarest.tolist())), np.uint64))
        start += len(text)
    return found


def _filters(found: np.ndarray) -> str:
    """Bloom filters of the features, a new one after every ``FEATURES_PER_FILTER``, in Base64."""
    number = np.arange(len(found)) // FEATURES_PER_FILTER
    bits = np.zeros((-(-len(found) // FEATURES_PER_FILTER), FILTER_BYTES * 8), bool)
    for i in range(BITS_PER_FEATURE):
        bits[number, (found >> np.uint64(11 * i)) & np.uint64(2047)] = True
    return base64.b64encode(np.packbits(bits).tobytes()).decode()


def text_digests(texts: Iterable[str | None]) -> list[str]:
    """The chained filters of every text; empty for an empty or missing text."""
    digests, group, size = [], [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= BYTES_AT_ONCE:
            digests += map(_filters, features(group))
            group, size = [], 0
    return digests + [_filters(f) for f in features(group)]


def digest_likeness(a: str | None, b: str | None) -> float:
    """From 0 to 1: the mean, over the filters of the shorter digest, of the best overlap with the other; fuller filters weigh more.

    An overlap is the number of common bits beyond those expected by chance, divided by the most there can be. The
    features of one filter may stand in two neighbouring ones of the other text, so these also count together.
    Two empty digests are alike (1), an empty and a filled one are not (0).
    """
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    few, many = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (a, b)), key=len)
    many = np.concatenate((many, many[:-1] | many[1:]))
    many_bits = np.bitwise_count(many).sum(axis=1, dtype=np.int64)
    few_bits = np.bitwise_count(few).sum(axis=1, dtype=np.int64)
    total = 0.0
    for one, bits in zip(few, few_bits):
        common = np.bitwise_count(many & one).sum(axis=1, dtype=np.int64)
        chance = bits * many_bits / (FILTER_BYTES * 8)
        most = np.minimum(bits, many_bits)
        total += bits * float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0.0, 1.0).max())
    return float(total / few_bits.sum())


@F.pandas_udf(StringType())
def digests(text: pd.Series) -> pd.Series:
    """``text_digests`` of a column."""
    return pd.Series(text_digests(text), dtype=object)


@F.pandas_udf(StructType([StructField(c, StringType()) for c in ("own", "edited", "next")]))
def digests_beside(text: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
    """Digests of three columns of texts, each text once: a row's following text mostly is the next row's own."""
    texts = list(dict.fromkeys([*text, *edited, *following]))
    digest = dict(zip(texts, text_digests(texts)))
    return pd.DataFrame({"own": text.map(digest), "edited": edited.map(digest), "next": following.map(digest)})


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``digest_likeness`` of two columns of digests."""
    return pd.Series([digest_likeness(x, y) for x, y in zip(a, b)], dtype=float)


def fingerprint(text: Column) -> Column:
    """The document fingerprint of a text column."""
    return digests(text)
