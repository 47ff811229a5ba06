"""Hard negatives for contrastive training, by a vertical scan of vector columns.

For each anchor, its most similar rows of the same label are its positives. A
hard negative of an anchor and one of its positives is a similar row of another
label whose score lies in a window below the positive's score. Components are
multiplied by ``scale`` and rounded down, so that scores are whole numbers and
ties are real ones.

Rows lie in files of columns, one for each dimension. For each anchor a file is
read one dimension after the other, those where the anchor is largest first.
The least and greatest value of each column still to come bound what a row can
gain or lose, so after every few columns all rows leave the candidates that
can no longer be among the best, or inside a window. The scores of those that
stay to the end are exact.

Anchors lie in files of their own. Each pair of files is one piece of work of
bounded size, dealt out evenly; a label or a place with most of the rows makes
no task larger. A task only returns the best rows of each anchor.

Rows with a null key, a null label or a null vector, or with a null or
non-finite component, take no part. Shorter vectors count as if zeros followed.
A row is never a partner of rows with its own key; otherwise repeated rows
count one by one. An anchor without positives, or whose windows are empty, has
no result rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.files import read_array, write_array
from sightline.llm.text import staged
from sightline.session import new_run_folder

#: Rows and anchors in one file, about.
ROWS, ANCHORS = 16384, 512
#: Dimensions that are read before candidates are looked through again.
STEP = 8

ROW_SCHEMA = pa.schema({"key": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.float64())})
_FOUND = "file int, place int, anchor long, rank int, positive long, positive_score long, partner long, score long"


def _write_columns(folder: str, scale: float):
    """Writes a task's rows (key, label, vector) as one array: keys, labels, then a row for each dimension."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, ROW_SCHEMA)
        if not len(rows):
            return
        vectors = rows.column("vector").combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        values = np.floor(vectors.flatten().to_numpy() * scale)
        if len(values) and np.abs(values).max() >= 2**53:
            raise OverflowError("a component is too large for exact scores; use a smaller scale")
        columns = np.zeros((2 + max(lengths), len(rows)), dtype=np.int64)
        columns[0], columns[1] = rows.column("key").to_numpy(), rows.column("label").to_numpy()
        columns[2:].T[np.arange(max(lengths)) < lengths[:, None]] = values
        path = write_array(folder, "columns", columns)
        yield pa.RecordBatch.from_pydict({"path": [path], "rows": pa.array([len(rows)], pa.int32())})

    return write


def _column_files(rows: DataFrame, folder: str, size: int, scale: float) -> DataFrame:
    """(file, path, rows): the rows written in files of about ``size`` rows, numbered from 0."""
    files = rows.repartition(max(1, -(-rows.count() // size))).mapInArrow(
        _write_columns(folder, scale), "path string, rows int")
    return staged(files.withColumn("file", F.spark_partition_id()), "column-files")


class _Columns:
    """A file's rows by column, in the smallest number type that keeps scores exact."""

    def __init__(self, path: str, rows: int):
        found = read_array(path, np.int64).reshape(-1, rows)
        self.keys, self.labels, values = found[0], found[1], found[2:]
        self.most = int(np.abs(values).max(initial=0))
        self.values = values.astype(_number_type(self.most**2 * len(values)))
        self.low, self.high = values.min(axis=1), values.max(axis=1)


def _number_type(largest: int) -> type:
    """The type that holds whole numbers up to this one exactly."""
    if largest >= 2**63:
        raise OverflowError("scores are too large for whole numbers of 64 bits; use a smaller scale")
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


@lru_cache(maxsize=2)
def _columns(path: str, rows: int) -> _Columns:
    return _Columns(path, rows)


def narrow(block: _Columns, anchor: np.ndarray, rows: np.ndarray,
           useful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows that stay useful to the end, and their scores with the anchor.

    ``useful`` gets the least and the greatest score that each row can still
    reach, and says which rows to go on with.
    """
    dims = min(len(anchor), len(block.values))
    anchor = anchor[:dims]
    kind = _number_type(max(int(np.abs(anchor).max(initial=0)), block.most)**2 * max(dims, 1))
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * block.low[:dims], anchor * block.high[:dims]])[:, order]
    # What the columns from each place on can add at least and at most.
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(rows), dtype=kind)
    for start in range(0, dims, STEP):
        own = order[start:start + STEP]
        scores += anchor[own].astype(kind) @ block.values[own][:, rows].astype(kind, copy=False)
        after = start + len(own)
        keep = useful(scores + kind(least[after]), scores + kind(most[after]))
        if not keep.all():
            rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    return rows, scores.astype(np.int64)


def _best(keys: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores in order; the smaller key goes first among equal ones."""
    return np.lexsort((keys, -scores))[:count]


def _floor(scores: np.ndarray, count: int, otherwise: float) -> float:
    """The score that ``count`` of the scores reach."""
    return np.partition(scores, -count)[-count] if len(scores) >= count else otherwise


def _positives(block: _Columns, anchors: _Columns, place: int, count: int) -> Iterator[tuple]:
    rows = np.flatnonzero((block.labels == anchors.labels[place]) & (block.keys != anchors.keys[place]))
    rows, scores = narrow(block, anchors.values[:, place].astype(np.int64), rows,
                          lambda least, most: most >= _floor(least, count, -np.inf))
    for i in _best(block.keys[rows], scores, count):
        yield None, None, None, int(block.keys[rows[i]]), int(scores[i])


def _negatives(block: _Columns, anchors: _Columns, place: int, count: int, wanted: np.ndarray) -> Iterator[tuple]:
    """For each wanted (rank, positive, score, low, high): the best rows with a score from low to high."""
    def useful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), dtype=bool)
        for low, high in wanted[:, 3:]:
            floor = _floor(least[(least >= low) & (most <= high)], count, low)
            keep |= (most >= floor) & (least <= high)
        return keep

    rows = np.flatnonzero((block.labels != anchors.labels[place]) & (block.keys != anchors.keys[place]))
    rows, scores = narrow(block, anchors.values[:, place].astype(np.int64), rows, useful)
    for rank, positive, positive_score, low, high in wanted.tolist():
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        for i in inside[_best(block.keys[rows[inside]], scores[inside], count)]:
            yield rank, positive, positive_score, int(block.keys[rows[i]]), int(scores[i])


def _search(count: int):
    """Looks for partners of every anchor of a file among the rows of another.

    A pair of files without ``wanted`` windows is searched for positives.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                block = _columns(pair["path"], pair["rows"])
                anchors = _columns(pair["anchor_path"], pair["anchor_rows"])
                if pair["wanted"] is None:
                    places = range(pair["anchor_rows"])
                    search_one = lambda p: _positives(block, anchors, p, count)
                else:
                    wanted = read_array(pair["wanted"], np.int64).reshape(-1, 6)
                    places, starts = np.unique(wanted[:, 0], return_index=True)
                    by_place = dict(zip(places.tolist(), np.split(wanted[:, 1:], starts[1:])))
                    search_one = lambda p: _negatives(block, anchors, p, count, by_place[p])
                rows = [(pair["file"], int(p), int(anchors.keys[p]), *found) for p in places for found in search_one(int(p))]
                if rows:
                    types = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     [f.split()[0] for f in _FOUND.split(", ")])

    return search


def _write_windows(folder: str):
    """Writes the windows of one file's anchors, in order of anchor and rank."""
    def write(group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("rank", "ascending")])
        names = ("place", "rank", "partner", "score", "low", "high")
        wanted = np.stack([group.column(c).to_numpy().astype(np.int64) for c in names], axis=1)
        return pa.table({"file": group.column("file")[:1], "wanted": [write_array(folder, "windows", wanted)]})

    return write


def _searched(anchors: DataFrame, blocks: DataFrame, count: int, each: list[str]) -> DataFrame:
    """The best partners of each anchor over all blocks, ranked again over ``each``."""
    last = anchors.agg(F.coalesce(F.max("file"), F.lit(0))).first()[0]
    # Only file names are paired here; the pairs are then dealt out one by one.
    each_file = blocks.select("path", "rows", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("file"))
    pairs = staged(each_file.join(anchors.select(
        "file", F.col("path").alias("anchor_path"), F.col("rows").alias("anchor_rows"), "wanted"), "file"), "file-pairs")
    found = pairs.repartition(max(1, min(pairs.count(), 100_000))).mapInArrow(_search(count), _FOUND)
    order = Window.partitionBy(*each).orderBy(F.desc("score"), "partner")
    return found.withColumn("place_in_all", F.row_number().over(order)).where(F.col("place_in_all") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: float = 256, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among the rows.

    ``window`` holds the least and the greatest score of a negative, in percent
    of its positive's. ``rank`` counts an anchor's negatives of one positive
    from 1. Keys and labels are whole numbers.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
               F.col(vector).cast("array<double>").alias("vector")]
    folder = new_run_folder(rows.sparkSession, "hard-negatives")
    blocks = _column_files(valid.select(*columns), folder, ROWS, scale)
    anchors = _column_files(valid.where(is_anchor).select(*columns), folder, ANCHORS, scale)

    each = ["file", "place"]
    near = _searched(anchors.withColumn("wanted", F.lit(None).cast("string")), blocks, positives, each)
    low, high = (F.lit(share) * F.col("score") for share in window)
    near = near.withColumns({"rank": F.col("place_in_all"), "low": F.ceil(low / 100).cast("long"),
                             "high": F.floor(high / 100).cast("long")}).where("low <= high")
    windows = near.groupBy("file").applyInArrow(_write_windows(folder), "file int, wanted string")
    found = _searched(anchors.join(windows, "file"), blocks, negatives, [*each, "rank"])
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"),
                        F.col("place_in_all").alias("rank"), F.col("partner").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
