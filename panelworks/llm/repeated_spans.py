"""Removal of bytes that belong to a long string which already stands earlier in the corpus.

A suffix array would rank every byte position by ever longer prefixes. Here only sampled positions
are ranked: every run of ``length`` bytes holds at least one, and equal runs hold it at the same place.
Ranks are hashes. Positions are first grouped by the ``SEED`` bytes that start there, and those that stand alone
drop out. The rest are grouped by all the bytes that any string over them can reach: whatever follows an
equal place is repeated as a whole. Only where a repeat begins or ends are single strings of the full
length compared.

Bytes that start in very many different surroundings, such as a stock phrase, would fill one task. They are
told apart early, and their strings are spread one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from panelworks.llm.byte_windows import local_minima, running, window_hashes
from panelworks.llm.frames import text_key
from panelworks.session import materialize

SEED = 32
KNOWN, OPEN, CROWDED = range(3)
STRINGS_AT_ONCE = 250_000
STRING = np.dtype([("hash", "<u8"), ("check", "<u8"), ("doc", "<i8"), ("at", "<i4")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("stop", "<i4")])
SAMPLES = ["bucket", "seeds", "around", "docs", "at", "crowded", "known_docs", "known_at", "spare_docs", "spare_at"]
LEFT = ["bucket", "docs", "starts", "sizes", "bytes", "strings", "spans"]
SPANS = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                    StructField("n_spans", LongType()), StructField("kept", BinaryType())])


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def sampled_places(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of one text, the hash of the ``SEED`` bytes there, and that of all strings' reach around it."""
    if len(data) < length:
        return (np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2)
    seeds = window_hashes(data, SEED)
    spread = length - SEED
    at = local_minima(seeds, spread + 1)
    # Beyond the ends of the text stand zeros; the family differs, so the hashes are independent.
    edge = np.zeros(spread, np.uint8)
    around = window_hashes(np.concatenate((edge, data, edge)), SEED + 2 * spread, 1)
    return at, seeds[at], around[at]


def _split(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers per bucket of 64-bit keys."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, edges):
        if len(rows):
            yield int(bucket[rows[0]]), rows


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a row of sorted keys differs from the one before it."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _by_surroundings(docs: np.ndarray, at: np.ndarray, seeds: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows in order of seed, surroundings and place, and where a new seed and new surroundings begin."""
    order = np.lexsort((at, docs, around, seeds))
    new_seed = _heads(seeds[order])
    return order, new_seed, new_seed | _heads(around[order])


def _nth_surroundings(new_seed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows, the number of their seed and how many other surroundings of it stand before theirs."""
    seed, kind = np.cumsum(new_seed) - 1, np.cumsum(first)
    return seed, kind - kind[np.flatnonzero(new_seed)][seed]


def _sample(buckets: int, length: int, most_kinds: int):
    """Sampled places of a batch of texts, packed per bucket of seeds.

    Of places with equal surroundings in the batch, all but the first are known to be repeated. A seed with more than
    ``most_kinds`` different surroundings is crowded: only so many of its places go to its bucket. Places that
    need no bucket (``known``, ``spare``) travel on a row of their own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, *sampled_places(_bytes_of(text), length)) for doc, text in zip(batch["doc"], batch["text"])]
            if not found:
                continue
            docs = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            at, seeds, around = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
            order, new_seed, first = _by_surroundings(docs, at, seeds, around)
            spare = first & (_nth_surroundings(new_seed, first)[1] >= most_kinds)
            listed, spare, known = order[first & ~spare], order[spare], order[~first]
            crowded = np.unique(seeds[spare])
            crowds = {bucket: crowded[rows].tobytes() for bucket, rows in _split(crowded, buckets)}
            pack = lambda rows: (docs[rows].tobytes(), at[rows].astype("<i4").tobytes())
            out = [(bucket, seeds[listed[rows]].tobytes(), around[listed[rows]].tobytes(), *pack(listed[rows]),
                    crowds.get(bucket, b""), b"", b"", b"", b"") for bucket, rows in _split(seeds[listed], buckets)]
            if len(known) or len(spare):
                out.append((int(docs[0] % buckets), b"", b"", b"", b"", b"", *pack(known), *pack(spare)))
            yield pd.DataFrame(out, columns=SAMPLES)
    return run


def _rank(most_kinds: int):
    """Of one bucket: every place with the step that settles it.

    ``KNOWN``: its surroundings stand earlier. ``OPEN``: its strings are compared with others of its seed.
    ``CROWDED``: its seed has too many different surroundings for one task.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        column = lambda name, kind: np.frombuffer(b"".join(group[name]), kind)
        docs, at, seeds = column("docs", "<i8"), column("at", "<i4"), column("seeds", "<u8")
        order, new_seed, first = _by_surroundings(docs, at, seeds, column("around", "<u8"))
        seed, _ = _nth_surroundings(new_seed, first)
        kinds = np.bincount(seed, weights=first)[seed] if len(seed) else np.empty(0)
        crowded = (kinds > most_kinds) | np.isin(seeds[order], column("crowded", "<u8"))
        known, spread, open_ = order[~first], order[first & crowded], order[first & ~crowded & (kinds > 1)]
        old, spare = column("known_at", "<i4"), column("spare_at", "<i4")
        return pd.DataFrame({
            "doc": np.concatenate((column("known_docs", "<i8"), docs[known], docs[open_], column("spare_docs", "<i8"), docs[spread])),
            "at": np.concatenate((old, at[known], at[open_], spare, at[spread])),
            "step": np.repeat([KNOWN, OPEN, CROWDED], [len(old) + len(known), len(open_), len(spare) + len(spread)])})
    return run


def _own_strings(data: np.ndarray, places: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Seed, first and last start of the strings that are compared for each place: those in which its seed is the smallest."""
    seeds = window_hashes(data, SEED)
    lowest = running(seeds, length - SEED + 1, np.minimum)
    for at in places:
        low = max(0, at - (length - SEED))
        own = np.flatnonzero(lowest[low:at + 1] == seeds[at])
        if len(own):
            yield seeds[at], low + int(own[0]), low + int(own[-1])


def _earlier(strings: np.ndarray) -> np.ndarray:
    """Which of the strings also stand at a smaller place. A place listed twice is no repeat."""
    order = np.lexsort((strings["at"], strings["doc"], strings["check"], strings["hash"]))
    heads = _heads(strings["hash"][order], strings["check"][order])
    first = strings[order[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]]
    again = np.zeros(len(order), bool)
    again[order] = (strings["doc"][order] != first["doc"]) | (strings["at"][order] != first["at"])
    return again


def _covered(strings: np.ndarray, length: int) -> np.ndarray:
    """The spans that the strings cover; those that start side by side share one."""
    rows = strings[np.lexsort((strings["at"], strings["doc"]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["doc"][1:] != rows["doc"][:-1]) | (rows["at"][1:] > rows["at"][:-1] + 1)
    spans = np.empty(int(new.sum()), SPAN)
    spans["doc"], spans["start"] = rows["doc"][new], rows["at"][new]
    spans["stop"] = rows["at"][np.append(new[1:], True)[:len(rows)]] + length
    return spans


def _strings_at(data: np.ndarray, doc: np.ndarray, at: np.ndarray, where: np.ndarray, length: int) -> np.ndarray:
    """The strings of ``data`` at ``where``, which stand at ``doc`` and ``at`` in the corpus."""
    strings = np.empty(len(where), STRING)
    strings["doc"], strings["at"] = doc, at
    for family, name in enumerate(("hash", "check")):
        strings[name] = window_hashes(data, length, family)[where]
    return strings


def _open_strings(buckets: int, length: int):
    """What is left to compare of a batch of texts.

    For open places, the bytes that their own strings span go to the bucket of their seed. For crowded places,
    every string goes to a bucket of its own hash; those that stand earlier in the batch are settled here (``spans``).
    """
    def singles(strings: list[np.ndarray]) -> pd.DataFrame:
        strings = np.concatenate(strings)
        again = _earlier(strings)
        new = strings[~again]
        out = [(bucket, b"", b"", b"", b"", new[rows].tobytes(), b"") for bucket, rows in _split(new["hash"], buckets)]
        out.append((int(strings["doc"][0] % buckets), b"", b"", b"", b"", b"", _covered(strings[again], length).tobytes()))
        return pd.DataFrame(out, columns=LEFT)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, docs, starts, sizes, parts, strings = [], [], [], [], [], []
            for doc, text, places, crowded in zip(batch["doc"], batch["text"], batch["open"], batch["crowded"]):
                data = _bytes_of(text)
                raw = data.tobytes()
                for seed, start, last in _own_strings(data, places, length):
                    keys.append(seed)
                    docs.append(doc)
                    starts.append(start)
                    parts.append(raw[start:last + length])
                    sizes.append(len(parts[-1]))
                if len(crowded):
                    chosen = np.zeros(len(data), bool)
                    for _, start, last in _own_strings(data, crowded, length):
                        chosen[start:last + 1] = True
                    at = np.flatnonzero(chosen)
                    if len(at):
                        strings.append(_strings_at(data, doc, at, at, length))
                    if sum(map(len, strings)) > STRINGS_AT_ONCE:
                        yield singles(strings)
                        strings = []
            if strings:
                yield singles(strings)
            docs, starts, sizes = np.array(docs, "<i8"), np.array(starts, "<i4"), np.array(sizes, "<i4")
            yield pd.DataFrame(
                [(bucket, docs[rows].tobytes(), starts[rows].tobytes(), sizes[rows].tobytes(), b"".join([parts[i] for i in rows]),
                  b"", b"") for bucket, rows in _split(np.array(keys, np.uint64), buckets)] if keys else [], columns=LEFT)
    return run


def _compare(length: int):
    """Of one bucket: the spans covered by strings of the full length that stand earlier."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        docs, starts, sizes, strings, spans = (np.frombuffer(b"".join(group[c]), kind) for c, kind in (
            ("docs", "<i8"), ("starts", "<i4"), ("sizes", "<i4"), ("strings", STRING), ("spans", SPAN)))
        data = np.frombuffer(b"".join(group["bytes"]), np.uint8)
        counts = sizes - length + 1
        part = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
        where = np.repeat(np.cumsum(sizes.astype(np.int64)) - sizes, counts) + offset
        opened = _strings_at(data, docs[part], starts[part] + offset, where, length)
        found = np.concatenate((spans, *[_covered(some[_earlier(some)], length) for some in (opened, strings)]))
        return pd.DataFrame({name: found[name] for name in SPAN.names})
    return run


def _cut(length: int):
    """What is left of each text, given its repeated places and where repeated spans start and stop."""
    @F.pandas_udf(SPANS)
    def cut(text: pd.Series, places: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for whole, at, begin, end in zip(text, places, starts, stops):
            data = _bytes_of(whole)
            steps = np.zeros(len(data) + 1, np.int32)
            if at is not None and len(at):
                at = np.asarray(at, np.int64)
                np.add.at(steps, np.maximum(at - (length - SEED), 0), 1)
                np.add.at(steps, np.minimum(at + length, len(data)), -1)
            if begin is not None:
                np.add.at(steps, np.asarray(begin, np.int64), 1)
                np.add.at(steps, np.asarray(end, np.int64), -1)
            gone = np.cumsum(steps[:-1]) > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        return pd.DataFrame(out, columns=SPANS.names)
    return cut


def _schema(columns: list[str]) -> str:
    """A bucket number and packed arrays."""
    return ", ".join(f"{c} {'int' if c == 'bucket' else 'binary'}" for c in columns)


def _numbered(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """All rows, and one row for each different document.

    Both are ``docs`` with its columns renamed to ``c0``, ``c1`` and so on, beside ``text`` and a unique ``doc`` in the order of the ids.

    ``doc`` is the id itself where ids are unique. Otherwise rows are numbered by id (a missing one last) and text, and
    fully equal texts under one id share a number.
    """
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"), *others)
    clashes = rows.groupBy("doc").agg(F.count("*").alias("n")).where((F.col("n") > 1) | F.col("doc").isNull())
    if clashes.isEmpty():
        rows = rows.where(F.col("doc").isNotNull())
        return rows, rows
    named = rows.withColumn("name", text_key(F.col("text"))).withColumnRenamed("doc", "old")
    numbers = materialize(named.select(F.col("old").alias("id"), F.col("name").alias("known")).distinct()
                          .orderBy(F.col("id").asc_nulls_last(), "known").withColumn("doc", F.monotonically_increasing_id()))
    rows = (named.join(numbers, F.col("old").eqNullSafe(F.col("id")) & (F.col("name") == F.col("known")))
            .drop("old", "id", "name", "known"))
    return rows, rows.dropDuplicates(["doc"])


def drop_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                        most_in_batch: int = 64, most_in_task: int = 100_000) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) to ``docs``.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a document with a smaller id, or
    further up in the same one. Strings are judged on the input. Matches never cross documents; NULL counts as
    empty, and texts shorter than ``length`` stay whole. Of rows with one id, equal ones count as one document.

    The two limits do not change the result. Where ``SEED`` equal bytes stand in more different surroundings than
    ``most_in_batch`` in one batch of texts, or ``most_in_task`` in all, their strings are compared one by one in many
    tasks and not together in one.
    """
    if length < SEED:
        raise ValueError(f"length must be at least {SEED}")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, texts = _numbered(docs, doc_id, text)
    samples = texts.select("doc", "text").mapInPandas(_sample(buckets, length, most_in_batch), _schema(SAMPLES))
    places = samples.groupBy("bucket").applyInPandas(_rank(most_in_task), "doc long, at int, step int")
    by_doc = materialize(places.groupBy("doc").agg(*[
        F.collect_list(F.when(F.col("step") == step, F.col("at"))).alias(name)
        for step, name in ((KNOWN, "known"), (OPEN, "open"), (CROWDED, "crowded"))]))
    # Both joins need the texts by document. With the same columns on both sides, Spark moves them once.
    left = by_doc.where((F.size("open") > 0) | (F.size("crowded") > 0))
    opened = texts.join(left.hint("shuffle_hash"), "doc").drop("known").mapInPandas(_open_strings(buckets, length), _schema(LEFT))
    spans = (opened.groupBy("bucket").applyInPandas(_compare(length), "doc long, start int, stop int")
             .groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))
    joined = rows.join(by_doc.select("doc", "known").hint("shuffle_hash"), "doc", "left").join(spans.hint("shuffle_hash"), "doc", "left")
    kept = [F.col("text" if c == text else f"c{i}").alias(c) for i, c in enumerate(docs.columns) if c not in SPANS.names]
    return joined.withColumn("cut", _cut(length)("text", "known", "starts", "stops")).select(*kept, "cut.*")
