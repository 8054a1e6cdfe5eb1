"""A random forest that is nowhere held as a whole: each tree grows in the tasks that also ask it.

Fully grown trees are as large as the rows they learned from, and there are many of
them. So the rows go to the trees instead: every tree, or every branch of one if there
are many rows, is a group of its own. It grows there, votes on the rows that belong to
it and is dropped; the votes are then added up per row. Draws follow from the row's key,
so a result doesn't depend on how rows are spread over partitions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import materialized

#: Values per feature that a cut can fall between.
BINS = 32
#: Rows that the bins, and the first cuts of trees over many rows, are chosen on.
SAMPLE_ROWS = 200_000
#: Rows of one group, about; trees over more rows are divided at their first cuts.
GROUP_ROWS = 400_000
#: Rows that are handed to the trees together.
PIECE_ROWS = 8192
#: The votes of one tree on one row. Whole numbers, whose sum doesn't depend on their order.
VOTES = 60_000
#: How often a tree draws a row: a Poisson distribution of mean one, as if drawn with replacement.
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])


class Tree(NamedTuple):
    """Nodes in arrays; rows up to ``cut`` go to ``child``, others to the one after it. Leaves have child 0."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    votes: np.ndarray


def draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often ``tree`` draws each row, from the hashes of the rows' keys."""
    x = keys.astype(np.uint64) ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWS, (x >> np.uint64(11)) * 2.0**-53).astype(np.uint8)


def _purity(counts: np.ndarray) -> np.ndarray:
    return (counts**2).sum(1) / np.maximum(counts.sum(1), 1)


def _best_cuts(node: np.ndarray, value: np.ndarray, label: np.ndarray, drawn: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best cut of ``value``: how pure both sides are, and the largest value of the first."""
    rows = np.sort((node * BINS + value) << 12 | label << 4 | drawn)
    cell, label, drawn = rows >> 12, rows >> 4 & 255, rows & 15
    ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]), len(cell) - 1)
    owner, value = np.divmod(cell[ends], BINS)
    below = np.stack([np.cumsum(np.where(label == c, drawn, 0))[ends] for c in range(total.shape[1])], 1)
    left = below - (np.cumsum(total, 0) - total)[owner]
    purity = _purity(left) + _purity(total[owner] - left)
    best = np.maximum.reduceat(purity, np.searchsorted(owner, np.arange(len(total))))
    places = np.flatnonzero(purity == best[owner])[::-1]
    at = np.zeros(len(total), np.int64)
    at[owner[places]] = places
    return best, value[at]


def grow(codes: np.ndarray, label: np.ndarray, drawn: np.ndarray, classes: int, rng: np.random.Generator, enough: int = 0) -> Tree:
    """A tree over the drawn rows, level by level, until no cut of the features tried makes a node purer.

    Every node tries the square root of the number of features. Nodes of up to ``enough`` draws stay whole.
    """
    codes, label, drawn = (a[drawn > 0] for a in (codes, label.astype(np.int64), drawn.astype(np.int64)))
    node, nodes, size, levels = np.zeros(len(codes), np.int64), 1, 1, []
    while nodes:
        total = np.bincount(node * classes + label, drawn, minlength=nodes * classes).astype(np.int64).reshape(-1, classes)
        sums = total.sum(1)
        feature, cut, child = np.zeros(nodes, np.uint8), np.zeros(nodes, np.uint8), np.zeros(nodes, np.int64)
        levels.append(Tree(feature, cut, child, (total * VOTES // np.maximum(sums, 1)[:, None]).astype(np.uint16)))
        mixed = np.flatnonzero((total.max(1) < sums) & (sums > enough))
        if not len(mixed):
            break
        place = np.full(nodes, -1)
        place[mixed] = np.arange(len(mixed))
        kept = place[node] >= 0
        codes, label, drawn, node, total = codes[kept], label[kept], drawn[kept], place[node[kept]], total[mixed]
        best = _purity(total) * (1 + 1e-9)
        found = np.zeros(len(mixed), bool)
        tried = np.argsort(rng.random((len(mixed), codes.shape[1])), 1)[:, : math.ceil(math.sqrt(codes.shape[1]))]
        for features in tried.T:
            purity, value = _best_cuts(node, codes[np.arange(len(codes)), features[node]], label, drawn, total)
            better = purity > best
            best[better], found[better] = purity[better], True
            feature[mixed[better]], cut[mixed[better]] = features[better], value[better]
        first = 2 * (np.cumsum(found) - 1)
        child[mixed[found]] = size + first[found]
        kept = found[node]
        codes, label, drawn, node = codes[kept], label[kept], drawn[kept], node[kept]
        node = first[node] + (codes[np.arange(len(codes)), feature[mixed[node]]] > cut[mixed[node]])
        nodes = 2 * int(found.sum())
        size += nodes
    return Tree(*(np.concatenate(parts) for parts in zip(*levels, strict=True)))


def leaves(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches."""
    node, going = np.zeros(len(codes), np.int64), np.arange(len(codes))
    while len(going := going[tree.child[node[going]] > 0]):
        at = node[going]
        node[going] = tree.child[at] + (codes[going, tree.feature[at]] > tree.cut[at])
    return node


def binned(rows: pd.DataFrame, features: list[str], cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of every row's features, a byte each."""
    return np.stack([np.searchsorted(edges, rows[c].to_numpy(float)) for c, edges in zip(features, cuts, strict=True)], 1).astype(np.uint8)


def summary(sample: DataFrame, features: list[str], whole: bool) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The cuts between the bins of each feature and, if ``whole``, the bins, class and hash of every row of ``sample``.

    Made in one task, since the rows themselves would take much memory on the driver; these
    take 23 bytes a row.
    """

    def sum_up(batches):
        parts = [batch for batch in batches if len(batch)]
        if parts:
            seen = pd.concat(parts)
            cuts = [np.unique(np.quantile(seen[c], np.arange(1, BINS) / BINS, method="lower")) for c in features]
            seen = seen if whole else seen.iloc[:0]
            rows = binned(seen, features, cuts), seen["label"].to_numpy().astype(np.int64), seen["_hash"].to_numpy()
            yield pd.DataFrame([[*(a.tobytes() for a in (*cuts, *rows))]], columns=names)

    names = [*(f"cuts{i}" for i in range(len(features))), "codes", "labels", "hashes"]
    found = sample.repartition(1).mapInPandas(sum_up, ", ".join(f"{n} binary" for n in names)).first() or [b""] * len(names)
    *cuts, codes, labels, hashes = found
    return [np.frombuffer(c) for c in cuts], np.frombuffer(codes, np.uint8).reshape(-1, len(features)), np.frombuffer(labels, np.int64), np.frombuffer(hashes, np.int64)


def forest_predictions(rows: DataFrame, sample: DataFrame, learned: int, features, key: list[str], classes: int, trees: int = 100, seed: int = 42) -> DataFrame:
    """``rows`` with a column prediction: the class from 0 to ``classes - 1`` that most votes of the forest are for.

    It learns from the rows whose column ``learn`` is true, ``learned`` in number, with
    their class in ``label``. ``sample`` holds at most about SAMPLE_ROWS of them.
    """
    features = list(features)
    spark, width = rows.sparkSession, len(features)
    hashed = F.xxhash64(*key)
    columns = [*[F.col(c).cast("double") for c in features], "label", hashed.alias("_hash")]
    cuts, codes, label, hashes = summary(sample.select(*columns), features, learned > GROUP_ROWS)

    tops: dict[int, Tree] = {}
    if learned > GROUP_ROWS:
        enough = GROUP_ROWS * len(codes) // learned

        def first_cuts(batches):
            for batch in batches:
                for t in batch["id"]:
                    top = grow(codes, label, draws(hashes, t, seed), classes, np.random.default_rng([seed, t]), enough)
                    yield pd.DataFrame({"tree": [t], **{name: [part.astype(np.int64).ravel().tobytes()] for name, part in top._asdict().items()}})

        schema = "tree long, feature binary, cut binary, child binary, votes binary"
        for r in spark.range(0, trees, 1, min(trees, 32)).mapInPandas(first_cuts, schema).collect():
            tops[r["tree"]] = Tree(*(np.frombuffer(part, np.int64) for part in r[1:]))

    # Written once, so that a row keeps its number.
    number = F.monotonically_increasing_id()
    numbered = materialized(rows.withColumn("_number", number), "forest_rows")
    numbered = numbered.withColumns({"_piece": F.expr(f"_number div {PIECE_ROWS}"), "_place": (F.col("_number") % PIECE_ROWS).cast("int")})

    def hand_out(pdf: pd.DataFrame) -> pd.DataFrame:
        """The piece's rows for every branch: bins, class and draws, a byte each."""
        codes, places, learn = binned(pdf, features, cuts), pdf["_place"].to_numpy(np.uint16), pdf["learn"].to_numpy(bool)
        hashes, label, out = pdf["_hash"].to_numpy(), pdf["label"].to_numpy(np.uint8), []
        for t in range(trees):
            data = np.column_stack([codes, label, np.where(learn, draws(hashes, t, seed), 0).astype(np.uint8)])
            branch = leaves(tops[t], codes) if tops else np.zeros(len(codes), np.int64)
            for b in np.unique(branch):
                own = branch == b
                out.append((t, b, pdf["_piece"].iloc[0], places[own].tobytes(), data[own].tobytes()))
        return pd.DataFrame(out, columns=["tree", "branch", "piece", "places", "data"])

    def vote(pdf: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(pdf["data"]), np.uint8).reshape(-1, width + 2)
        codes = data[:, :width]
        tree = grow(codes, data[:, width], data[:, width + 1], classes, np.random.default_rng([seed, pdf["tree"].iloc[0], pdf["branch"].iloc[0], 1]))
        ends = np.cumsum([len(p) // 2 for p in pdf["places"]])[:-1]
        votes = [v.tobytes() for v in np.split(tree.votes[leaves(tree, codes)], ends)]
        return pd.DataFrame({"piece": pdf["piece"], "places": pdf["places"], "votes": votes})

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((PIECE_ROWS, classes), np.int64)
        for places, votes in zip(pdf["places"], pdf["votes"], strict=True):
            sums[np.frombuffer(places, np.uint16)] += np.frombuffer(votes, np.uint16).reshape(-1, classes)
        return pd.DataFrame({"_piece": pdf["piece"].iloc[0], "_place": np.arange(PIECE_ROWS), "prediction": sums.argmax(1)})

    branches = sum(int((top.child == 0).sum()) for top in tops.values()) or trees
    packed = numbered.select("_piece", "_place", "learn", "label", *features, hashed.alias("_hash")).repartition(1 + learned // 50_000, "_piece")
    handed = packed.groupBy("_piece").applyInPandas(hand_out, "tree int, branch long, piece long, places binary, data binary")
    votes = handed.repartition(branches, "tree", "branch").groupBy("tree", "branch").applyInPandas(vote, "piece long, places binary, votes binary")
    counted = votes.groupBy("piece").applyInPandas(count, "_piece long, _place int, prediction int")
    return numbered.join(counted, ["_piece", "_place"]).drop("_piece", "_place", "_number")
