"""Zones of a vector table around centres, and which of them a query can leave out.

Every vector belongs to its nearest centre; a centre's vectors are cut into rings by their distance to it. By
the triangle inequality, no vector of a ring is nearer to a query than the gap between the ring and the
query's own distance to the centre. Rings beyond the best neighbours found so far need no comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.session import materialize

#: Bounds of what every task holds of the index: centres, and rings around each.
MOST_CENTRES, MOST_RINGS = 512, 64
#: Vectors that the centres are fitted on, for each centre.
FITTED_PER_CENTRE = 16
#: Gaps between queries and zones that a task works out at a time.
GAPS_AT_ONCE = 2_000_000


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    if vectors.shape[1] != centres.shape[1]:
        raise ValueError("query and corpus vectors differ in length")
    square = (vectors * vectors).sum(axis=1)[:, None] + (centres * centres).sum(axis=1)[None, :] - 2.0 * vectors @ centres.T
    return np.sqrt(np.maximum(square, 0.0))


def fit_centres(sample: np.ndarray, n: int, steps: int = 8) -> np.ndarray:
    """``n`` centres of a sample by k-means, starting from its first different rows."""
    centres = np.unique(sample, axis=0)
    centres = centres[np.random.default_rng(3).permutation(len(centres))[:n]]
    for _ in range(steps):
        nearest = _distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


@dataclass
class ZoneMap:
    """Centres, and per zone its number, centre, distances to it of the nearest and farthest vector, and row count."""

    centres: np.ndarray
    zone: np.ndarray
    centre: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    rows: np.ndarray

    def gaps(self, vectors: np.ndarray, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Per vector and zone (or those at ``which``), a distance that no vector of the zone comes below."""
        centres, place = np.unique(self.centre[which], return_inverse=True)
        own = _distances(vectors, self.centres[centres])[:, place]
        # Distances by matrix products are a little off; the gap must not be too large.
        slack = 1e-6 * (1.0 + own)
        return np.maximum(np.maximum(self.nearest[which] - own, own - self.farthest[which]) - slack, 0.0)

    def _steps(self, n: int) -> list[slice]:
        step = max(1, GAPS_AT_ONCE // len(self.zone))
        return [slice(s, s + step) for s in range(0, n, step)]

    def home(self, vector: Column) -> Column:
        """The zone in which to search first: of the smallest gap, with the nearest centre."""
        @F.pandas_udf("int")
        def first(vectors: pd.Series) -> pd.Series:
            found = []
            for part in self._steps(len(vectors)):
                values = np.stack(vectors.iloc[part].to_numpy()).astype(np.float64)
                order = self.gaps(values) + 1e-3 * _distances(values, self.centres)[:, self.centre]
                found.append(self.zone[order.argmin(axis=1)])
            return pd.Series(np.concatenate(found) if found else [], dtype="int32")
        return first(vector)

    def areas(self, most_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Zones put together to areas of about ``most_rows`` rows: per zone its first area and their number.

        Only a zone with more rows than that has several areas, and shares them with no other.
        """
        first, parts, area, filled = [], [], 0, 0
        for rows in self.rows.tolist():
            if filled and filled + rows > most_rows:
                area, filled = area + 1, 0
            first.append(area)
            parts.append(math.ceil(rows / most_rows))
            area, filled = (area + parts[-1], 0) if parts[-1] > 1 else (area, filled + rows)
        return np.array(first), np.array(parts)

    def open_areas(self, vector: Column, home: Column, most: Column, first: np.ndarray, parts: np.ndarray) -> Column:
        """The areas with a zone, other than ``home``, that may hold a vector at a squared distance of at most ``most``."""
        _, starts = np.unique(first, return_index=True)

        @F.pandas_udf("array<int>")
        def reached(vectors: pd.Series, homes: pd.Series, limits: pd.Series) -> pd.Series:
            found = []
            for part in self._steps(len(vectors)):
                gaps = self.gaps(np.stack(vectors.iloc[part].to_numpy()).astype(np.float64))
                near = (gaps * gaps <= limits.to_numpy()[part, None]) & (self.zone[None, :] != homes.to_numpy()[part, None])
                open_ = np.repeat(np.logical_or.reduceat(near, starts, axis=1), parts[starts], axis=1)
                found += [np.flatnonzero(row).astype(np.int32) for row in open_]
            return pd.Series(found, dtype=object)
        return reached(vector, home, most)


def build_zones(corpus: DataFrame, zone_rows: int) -> tuple[DataFrame, ZoneMap | None]:
    """``corpus`` (``cid``, ``cv``) with its ``zone``, and the map of all zones; about ``zone_rows`` rows share a zone.

    Zones grow once there are as many as the bounds allow. The centres are fitted on a sample of bounded size; every
    row is indexed, and any centres give exact results.
    """
    zones = math.ceil(corpus.count() / zone_rows)
    if not zones:
        return corpus.withColumn("zone", F.lit(0)), None
    n_centres = min(zones, MOST_CENTRES)
    rings = min(math.ceil(zones / n_centres), MOST_RINGS)
    sample = corpus.orderBy(F.xxhash64("cid"), "cid").limit(n_centres * FITTED_PER_CENTRE).select("cv").collect()
    centres = fit_centres(np.array([r["cv"] for r in sample], dtype=np.float64), n_centres)

    @F.pandas_udf("centre int, distance double")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        distances = _distances(np.stack(vectors.to_numpy()).astype(np.float64), centres)
        nearest = distances.argmin(axis=1)
        return pd.DataFrame({"centre": nearest, "distance": distances[np.arange(len(nearest)), nearest]})

    rows = materialize(corpus.select("cid", "cv", placed("cv").alias("place")).select("cid", "cv", "place.*"))
    steps = F.array(*[F.lit(i / rings) for i in range(1, rings)]) if rings > 1 else None
    edges = rows.groupBy("centre").agg((F.percentile_approx("distance", steps) if rings > 1 else F.array().cast("array<double>")).alias("edges"))
    ring = F.size(F.filter("edges", lambda edge: edge < F.col("distance")))
    zoned = rows.join(F.broadcast(edges), "centre").select("cid", "cv", "centre", "distance", (F.col("centre") * rings + ring).alias("zone"))
    table = zoned.groupBy("zone", "centre").agg(F.min("distance"), F.max("distance"), F.count("*")).orderBy("zone").collect()
    columns = [np.array(c) for c in zip(*table)]
    return zoned.select("cid", "cv", "zone"), ZoneMap(centres, *columns)
